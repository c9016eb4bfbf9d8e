#!/usr/bin/env python3
"""Map script: reads access-log lines on stdin and prints the day of each line.

The day is the text between the first '[' and the next ':' after it.  Lines
without both characters print nothing.
"""

import sys


def day_of(line: str):
    start = line.find("[")
    if start < 0:
        return None
    stop = line.find(":", start + 1)
    if stop < 0:
        return None
    return line[start + 1:stop]


def main() -> None:
    out = sys.stdout
    for raw in sys.stdin:
        day = day_of(raw.rstrip("\n"))
        if day is not None:
            out.write(day + "\n")


if __name__ == "__main__":
    main()

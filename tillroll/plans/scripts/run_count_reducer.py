#!/usr/bin/env python3
"""Reduce script: reads keys on stdin, grouped so equal keys are adjacent, and prints
each key with the number of its lines, tab-separated."""

import sys


def main() -> None:
    out = sys.stdout
    current, count = None, 0
    for raw in sys.stdin:
        key = raw.rstrip("\n")
        if key == current:
            count += 1
            continue
        if current is not None:
            out.write(f"{current}\t{count}\n")
        current, count = key, 1
    if current is not None:
        out.write(f"{current}\t{count}\n")


if __name__ == "__main__":
    main()

"""Common Log Format access lines.

``host ident user [dd/MMM/yyyy:HH:mm:ss zone] "METHOD path PROTOCOL" status bytes``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# host, ident, user, [time], "request", three-digit status, bytes as digits or '-'.
ACCESS_LINE = r'^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}) (\d+|-)$'
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def day_text(line: Column) -> Column:
    """The text between the first ``[`` and the next ``:`` after it; NULL when there is none."""
    start = F.instr(line, "[")
    stop = F.call_function("locate", F.lit(":"), line, start + 1)
    return F.when((start > 0) & (stop > 0), F.substring(line, start + 1, stop - start - 1))


def access_fields(line: Column) -> dict[str, Column]:
    """Typed fields of an access line; ``ok`` is false when the line is not in the format."""
    def group(i: int) -> Column:
        return F.regexp_extract(line, ACCESS_LINE, i)

    request = F.split(group(5), " ", -1)
    three = F.size(request) == 3
    return {
        "ok": line.rlike(ACCESS_LINE),
        "host": group(1),
        "user": group(3),
        "ts": F.try_to_timestamp(group(4), F.lit(ACCESS_TIME_FORMAT)),
        "method": F.when(three, F.get(request, 0)),
        "path": F.when(three, F.get(request, 1)),
        "status": group(6).try_cast("int"),
        "bytes": F.when(group(7) != "-", group(7).try_cast("bigint")),
    }

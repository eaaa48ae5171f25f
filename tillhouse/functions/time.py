"""Wall-clock timestamps (``timestamp_ntz``) handled without any time zone.

Till and landing timestamps are wall clock times with no zone. Casting them
to zoned timestamps would make differences depend on the session's time
zone (an hour off across a daylight-saving change), so differences are
taken with ``timestamp_diff`` on the wall-clock values themselves, and
literals are built from text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
MICROS_PER_HOUR = 3_600_000_000.0


def ntz_literal(value: _dt.datetime | _dt.date | None) -> Column:
    """A wall-clock timestamp literal, independent of Python's and Spark's zones."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (wall clock, no zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double (wall clock, no zone)."""
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def wall_micros(ts: Column) -> Column:
    """Microseconds of a wall-clock timestamp since 1970-01-01 00:00."""
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)

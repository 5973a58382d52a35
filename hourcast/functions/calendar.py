"""Wall-clock time expressions.

Trip times are ``timestamp_ntz``: local meter time with no zone. Every
expression here keeps that meaning, so results do not depend on the session
time zone (``date_trunc`` would convert through it and misplace hours on
daylight-saving days, so hour buckets use ``window`` instead).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal; comparisons against it reach the Parquet scan."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast(TimestampNTZType())


def hour_bucket(ts: Column | str, duration: str = "1 hour") -> Column:
    """Tumbling bucket ``struct<start, end>`` aligned to midnight; a row whose timestamp is NULL is dropped."""
    return F.window(ts, duration)


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated down to its whole hour, still ``timestamp_ntz``."""
    return hour_bucket(ts).start


def hour_of_day(ts: Column | str) -> Column:
    """0 to 23."""
    return F.hour(ts)


def day_of_week(ts: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(ts)


def year_of(ts: Column | str) -> Column:
    return F.year(ts)


def pickup_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


_EPOCH = "1970-01-01 00:00:00"


def wall_clock_instant(ts: Column | str) -> Column:
    """The ``timestamp`` whose UTC fields equal the wall-clock ``timestamp_ntz``.

    Streaming watermarks need a zoned timestamp. This mapping shifts no
    hour and skips no daylight-saving gap, whatever the session zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(_EPOCH), ts))


def wall_clock_ntz(instant: Column | str) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz(_EPOCH))

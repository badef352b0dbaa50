"""Calendar and window arithmetic on epoch seconds.

All functions use integer arithmetic, so results are in UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    timestamp_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def time_bucket(ts: Column, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned window containing ``ts``. Rounds down, so second -1 is in window -1."""
    return call_function("div", ts, lit(window_seconds)) - (
        ts % window_seconds < 0
    ).cast("long")


def bucket_start(bucket: Column, window_seconds: int) -> Column:
    """Return the start timestamp of a :func:`time_bucket` window."""
    return timestamp_seconds(bucket * window_seconds)


def utc_date(ts: Column) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def utc_year(ts: Column) -> Column:
    """Return the UTC calendar year of ``ts``."""
    return year(utc_date(ts))


def nearest_day(ts: Column) -> Column:
    """Round ``ts`` to the nearest UTC midnight and return its date. Noon rounds up to the next day."""
    return utc_date(ts + SECONDS_PER_DAY // 2)


def in_period(ts: Column, start: int | None = None, end: int | None = None) -> Column:
    """Return whether ``start <= ts < end``. A bound of None leaves that side unbounded."""
    condition = ts.isNotNull()
    if start is not None:
        condition &= ts >= start
    if end is not None:
        condition &= ts < end
    return condition

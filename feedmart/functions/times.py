"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Built-ins such as date_trunc and unix_timestamp depend on the session time zone. These helpers use only
interval arithmetic, so they return the same result in every session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

UTC_NOW_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(current_timestamp()) * INTERVAL '0.000001' SECOND"
# The earliest supported midnight, so offsets are non-negative and integer division always rounds down.
_ORIGIN_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
# For example 2026-06-02 05:15:00+00:00 or 2026-06-02 01:15:00.250000-04:00.
_TIME_WITH_OFFSET = (
    r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?)([+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def utc_now() -> Column:
    return F.expr(UTC_NOW_SQL)


def to_date(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units between two timestamps."""
    return F.call_function("div", end - start, interval(unit))


def seconds_between(start: Column, end: Column) -> Column:
    """Return end minus start in fractional seconds."""
    return units_between(start, end, MICROSECOND) / 1e6


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from a midnight origin."""
    return units_between(F.expr(_ORIGIN_SQL), timestamp, width)


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    return F.expr(_ORIGIN_SQL) + bucket_index * interval(width)


def floor_time(timestamp_col: str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return time_bucket_start(time_bucket_index(F.col(timestamp_col), width), width)


def parse_time_with_offset(text: Column) -> Column:
    """Parse a timestamp with a UTC offset and convert it to UTC. Return null for any other input."""
    local_time = F.regexp_extract(text, _TIME_WITH_OFFSET, 1).try_cast("timestamp_ntz")
    utc_offset = F.regexp_extract(text, _TIME_WITH_OFFSET, 2).try_cast(
        "interval hour to minute"
    )
    return local_time - utc_offset

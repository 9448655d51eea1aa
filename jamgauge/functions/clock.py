"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

This module avoids `date_trunc`, `date_format` and `timestampdiff` because they convert through the
session time zone, which shifts timestamps that fall in a daylight saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    floor,
    lit,
    replace,
    rpad,
    sequence,
    weekday,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86_400

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d{1,6})?\z"
# No valid timestamp precedes the origin, so truncating an offset from it always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def parse_iso(text: Column | str) -> Column:
    """Parse a YYYY-MM-DDTHH:MM:SS[.ffffff] string, returning null if it is invalid."""
    text = _to_column(text)
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS[.ffffff], omitting a zero fraction."""
    text = replace(_to_column(timestamp).cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def duration_seconds(duration: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return duration.cast("decimal(18,6)").cast("double")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`."""
    return duration_seconds(_to_column(end) - _to_column(start))


def is_within_seconds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Return whether `end` is at most the given number of seconds after `start`."""
    return _to_column(end) - _to_column(start) <= interval(seconds)


def to_microseconds(timestamp: Column | str) -> Column:
    """Return the microseconds since 0001-01-01. The result is never negative."""
    return call_function(
        "div", _to_column(timestamp) - expr(_ORIGIN), expr(_MICROSECOND)
    )


def to_whole_seconds(timestamp: Column | str) -> Column:
    """Return the seconds since 0001-01-01, rounded down."""
    return (_to_column(timestamp) - expr(_ORIGIN)).cast("bigint")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the clock-aligned bucket that contains the timestamp."""
    return floor(to_whole_seconds(timestamp) / bucket_seconds)


def ceil_time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the first bucket that starts at or after the timestamp."""
    return time_bucket(_to_column(timestamp) - expr(_MICROSECOND), bucket_seconds) + 1


def time_bucket_start(bucket_index: Column | str, bucket_seconds: int) -> Column:
    """Return the start timestamp of the given bucket."""
    return expr(_ORIGIN) + interval(bucket_seconds) * _to_column(bucket_index)


def to_fractional_days(timestamp: Column | str) -> Column:
    """Return the fractional days since 0001-01-01, used to split a time series into slices."""
    return to_whole_seconds(timestamp) / DAY


def to_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of the dates from `start` to `end`, inclusive."""
    return sequence(to_date(start), to_date(end))


def day_partition_value(timestamp: Column | str) -> Column:
    """Return the timestamp's partition value: YYYY-MM-DD, or 'undated' for null."""
    return coalesce(to_date(timestamp).cast("string"), lit("undated"))


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5

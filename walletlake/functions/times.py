"""Date and timestamp helpers that work in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time(), timezone.utc)


def day_start(day: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def epoch_day(timestamp: Column | str) -> Column:
    """Return days since the Unix epoch. Unlike a date, this can be collected to Python even before year 1."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date. A cast would use the session time zone."""
    return date_from_unix_date(epoch_day(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day, 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY)) / 3600).cast(
        "int"
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + unix_seconds(timestamp).cast("interval second")).cast("string")


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration. Interval arithmetic would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(unix_micros(timestamp) / to_micros(width))


def time_buckets(start: Column | str, end: Column | str, width: timedelta) -> Column:
    """Return the indices of the time buckets that overlap the closed interval ``[start, end]``."""
    return sequence(time_bucket(start, width), time_bucket(end, width))

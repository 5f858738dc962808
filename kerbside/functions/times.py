"""Timestamp parsing, formatting and bucketing. Days and weeks use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    trunc,
    try_add,
    try_multiply,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

# Inclusive bounds of the years 1 to 9999, in microseconds since the Unix epoch.
_FORMATTABLE_MICROS_RANGE = (-62_135_596_800_000_000, 253_402_300_799_999_999)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_time(text: Column) -> Column:
    """Parse a full ISO timestamp, defaulting to UTC if it has no time zone. Return null for any other input."""
    with_timezone = when(text.rlike(rf"{_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_timezone.when(
        text.rlike(rf"{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).try_cast(TimestampType())


def format_time(timestamp: Column, offset_minutes: Column | None = None) -> Column:
    """Format a timestamp, plus an optional offset, as a UTC string with six fractional digits or none.

    Return null if the resulting year is outside 1 to 9999.
    """
    epoch_micros = unix_micros(timestamp)
    if offset_minutes is not None:
        epoch_micros = try_add(
            epoch_micros,
            try_multiply(offset_minutes.cast("long"), lit(MICROS_PER_MINUTE)),
        )
    valid_micros = when(epoch_micros.between(*_FORMATTABLE_MICROS_RANGE), epoch_micros)
    timestamp_ntz = timestamp_add(
        "MICROSECOND", valid_micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    formatted = replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))
    return rpad(
        formatted, when(epoch_micros % MICROS_PER_SECOND == 0, 19).otherwise(26), "0"
    )


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-duration bucket containing a timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    bucket_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def time_bucket_start(bucket: Column, duration: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return timestamp_micros(bucket * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND

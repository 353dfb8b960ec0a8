"""UTC time expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\z"
_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def parse_utc(text: Column) -> Column:
    """Parse a timestamp in the exact format `yyyy-MM-dd HH:mm:ss UTC`, returning null for invalid input."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_micros(timestamp_diff("MICROSECOND", epoch, timestamp_ntz))


def utc_date(timestamp: Column) -> Column:
    """Return the date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the hour of the day in UTC (0 to 23)."""
    return pmod(floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR), lit(24)).cast("int")


def utc_weekday(timestamp: Column) -> Column:
    """Return the day of the week in UTC (Monday is 0)."""
    return weekday(utc_date(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND

"""Column functions for timestamps, local times and times of day.

An instant is a `timestamp` and a local (wall-clock) time is a `timestamp_ntz`. A time of day is the number of
microseconds since midnight, so comparing and bucketing it is plain integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    from_utc_timestamp,
    isnotnull,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    to_date,
    unix_date,
    unix_micros,
    when,
)

from waitlens.functions.columns import ColumnOrName, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def whole(value: ColumnOrName, unit: int) -> Column:
    """Integer-divide a non-negative integer by `unit`."""
    return call_function("div", value, lit(unit))


def floor_to(micros: ColumnOrName, unit: int) -> Column:
    """Round a number of microseconds down to a multiple of `unit`."""
    return as_column(micros) - pmod(micros, lit(unit))


def floor_timestamp(timestamp: ColumnOrName, unit: int) -> Column:
    """Round a timestamp down to a `unit` such as `SECOND`, `MINUTE` or `QUARTER_HOUR`."""
    return timestamp_micros(floor_to(unix_micros(timestamp), unit))


def shift_timestamp(timestamp: ColumnOrName, micros: int) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def shift_fixed_offset(timestamp: ColumnOrName, hours: float) -> Column:
    """Shift a timestamp by a fixed number of hours. This approximates local time but ignores daylight saving."""
    return shift_timestamp(timestamp, int(hours * HOUR))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(whole(floor_to(unix_micros(timestamp), DAY), DAY))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_micros(unix_date(day) * DAY)


def make_local_time(day: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine a date and a time of day into a local time, or null if either is null."""
    return timestamp_add(
        "MICROSECOND", time_of_day, as_column(day).cast("timestamp_ntz")
    )


def to_local_time(timestamp: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a timestamp to local time in an IANA time zone. For entire tables, `localize` is much faster."""
    shifted = from_utc_timestamp(timestamp, as_column(zone))
    return make_local_time(date_from_unix_date(lit(0)), unix_micros(shifted))


def split_local_time(local_time: ColumnOrName) -> tuple[Column, Column]:
    """Split a local time into its date and time of day, truncating fractional seconds."""
    local_time = as_column(local_time)
    day = to_date(local_time)
    return day, (local_time - day.cast("timestamp_ntz")).cast("long") * SECOND


def two_digits(number: ColumnOrName) -> Column:
    """Format a number from 0 to 99 as a zero-padded, two-digit string."""
    return lpad(number, 2, "0")


def format_time_of_day(time_of_day: ColumnOrName, seconds: bool = True) -> Column:
    """Format a time of day as `HH:mm:ss`, or `HH:mm` if `seconds` is false. Truncates rather than rounds."""
    sixty = lit(60)
    parts = [whole(time_of_day, HOUR), pmod(whole(time_of_day, MINUTE), sixty)]
    if seconds:
        parts.append(pmod(whole(time_of_day, SECOND), sixty))
    return when(isnotnull(time_of_day), concat_ws(":", *map(two_digits, parts)))

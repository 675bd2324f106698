"""Strict parsers from raw strings to typed values. Input that doesn't match the expected format yields null.

Spark's casts are lenient (they trim, and accept signs and partial dates), so each is guarded by a regex.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    ifnull,
    lit,
    replace,
    rlike,
    rpad,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from waitlens.functions.clock import SECOND, make_local_time
from waitlens.functions.columns import ColumnOrName, as_column
from waitlens.schemas import DATE, BOOLEAN, TIMESTAMP, LONG, STRING, TIMESTAMP_NTZ

_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d"


def _when_matches(text: ColumnOrName, pattern: str, value: Column) -> Column:
    return when(rlike(text, lit(rf"\A{pattern}\z")), value)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer without precision loss, accepting the `.0` suffix that spreadsheets add."""
    return _when_matches(
        text, r"-?\d+(?:\.0)?", substring_index(text, ".", 1).try_cast("long")
    )


def coerce_id(text: ColumnOrName, default: int = 0) -> Column:
    """Parse a ride ID, falling back to `default` if the text is null or not an integer."""
    return ifnull(parse_integer(text), lit(default))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse `true` or `false` as a boolean, ignoring case."""
    return _when_matches(text, "(?i:true|false)", as_column(text).try_cast("boolean"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in `yyyy-MM-dd` or `yyyy/MM/dd` format, with an optional trailing ` 00:00:00`."""
    normalized = replace(text, lit("/"), lit("-"))
    return _when_matches(
        text, rf"{_YEAR}([-/])\d\d\1\d\d(?: 00:00:00)?", normalized.try_cast("date")
    )


def parse_time_of_day(text: ColumnOrName, require_seconds: bool = False) -> Column:
    """Parse a time of day in `HH:mm:ss` format. `HH:mm` is also accepted unless `require_seconds` is set."""
    padded = rpad(text, 8, ":00")
    hours, minutes, seconds = (
        substring(padded, start, 2).try_cast("long") for start in (1, 4, 7)
    )
    pattern = _HOUR_MINUTE + (_SECONDS if require_seconds else f"(?:{_SECONDS})?")
    return _when_matches(
        text, pattern, ((hours * 60 + minutes) * 60 + seconds) * SECOND
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 UTC timestamp: `T` or space separator, optional fraction, optional `Z` or `+00:00`."""
    without_zone = substring_index(substring_index(text, "+", 1), "Z", 1)
    pattern = rf"{_YEAR}-\d\d-\d\d[T ]{_HOUR_MINUTE}{_SECONDS}(?:\.\d+)?(?:Z|\+00:00)?"
    return _when_matches(
        text, pattern, concat(without_zone, lit("Z")).try_cast("timestamp")
    )


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date and time without a time zone. Seconds and fractional seconds are optional."""
    pattern = rf"{_YEAR}-\d\d-\d\d[T ]{_HOUR_MINUTE}(?:{_SECONDS}(?:\.\d+)?)?"
    return _when_matches(text, pattern, as_column(text).try_cast("timestamp_ntz"))


def combine_date_time(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Parse separate date and time columns into a local time, or null if either is invalid."""
    return make_local_time(parse_date(date_text), parse_time_of_day(time_text))


_PARSERS: dict[DataType, Callable[[ColumnOrName], Column]] = {
    STRING: as_column,
    LONG: parse_integer,
    BOOLEAN: parse_flag,
    DATE: parse_date,
    TIMESTAMP: parse_instant,
    TIMESTAMP_NTZ: parse_wall_clock,
}


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse text with this module's parser for the given Spark `data_type`."""
    if data_type not in _PARSERS:
        raise ValueError(f"no parser for {data_type.simpleString()}")
    return _PARSERS[data_type](text)

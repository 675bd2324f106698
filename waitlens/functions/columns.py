"""Small helpers for writing column functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, get, ifnull, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`. An existing `Column` is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def nth_word(words: Sequence[str], index: Column) -> Column:
    """Return the element of `words` at the zero-based `index`, or null if it is out of range."""
    return get(lit(list(words)), index)


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range `low`..`high`. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def is_true(condition: ColumnOrName) -> Column:
    """Return `condition`, treating null as false."""
    return ifnull(condition, lit(False))

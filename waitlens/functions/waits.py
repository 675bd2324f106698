"""Column functions for wait times: rounding, ride status and crowd levels."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import concat, ifnull, lit, rint, signum, try_divide, when

from waitlens.functions.columns import ColumnOrName, as_column, clamp, is_true, nth_word
from waitlens.rules import CLOSED_LABEL, CROWD_LEVELS, DAILY_WAIT_SCALE

Rounding = Literal["half_up", "half_even"]
OpenPolicy = Literal["zero_closes", "from_wait", "non_negative", "always"]


def round_wait(mean: ColumnOrName, rounding: Rounding = "half_up") -> Column:
    """Round a mean wait to whole minutes. Ties go away from zero (`half_up`) or to the even number (`half_even`)."""
    if rounding == "half_up":
        # The cast truncates towards zero. This avoids Spark's `round`, which converts every value to a decimal.
        return (signum(mean) * 0.5 + as_column(mean)).cast("long")
    if rounding == "half_even":
        return rint(mean).cast("long")
    raise ValueError(f"unknown rounding: {rounding}")


def derive_open_flag(
    policy: OpenPolicy,
    is_open: ColumnOrName = "is_open",
    wait: ColumnOrName = "wait_time",
) -> Column:
    """Derive a reading's open flag using a source-specific `policy`.

    `zero_closes` sets the flag to false when the wait is 0 and otherwise preserves it, including null. `from_wait`
    is wait > 0 and `non_negative` is wait >= 0; both are false for a null wait. `always` is true for every row.
    """
    if policy == "zero_closes":
        return when(as_column(wait) == 0, False).otherwise(as_column(is_open))
    if policy == "from_wait":
        return is_true(as_column(wait) > 0)
    if policy == "non_negative":
        return is_true(as_column(wait) >= 0)
    if policy == "always":
        return lit(True)
    raise ValueError(f"unknown open-flag policy: {policy}")


def is_running(
    is_open: ColumnOrName = "is_open", wait: ColumnOrName = "wait_time"
) -> Column:
    """Return whether a ride is flagged open and has a positive wait. Never null."""
    return is_true(as_column(is_open) & (as_column(wait) > 0))


def ride_status(
    is_open: ColumnOrName = "is_open", wait: ColumnOrName = "wait_time"
) -> Column:
    """Return a status label such as `25 min`, or `CLOSED_LABEL` if not flagged open or the wait is 0 or null."""
    has_queue = as_column(is_open) & (as_column(wait) != 0)
    return when(has_queue, concat(wait, lit(" min"))).otherwise(CLOSED_LABEL)


def is_stopped(wait: ColumnOrName) -> Column:
    """Return whether a bucket's rounded mean wait indicates downtime, meaning it is null or at most 0."""
    return ifnull(as_column(wait) <= 0, lit(True))


def mask_downtime(wait: ColumnOrName) -> Column:
    """Return a bucket's rounded mean wait, or null if it indicates downtime."""
    wait = as_column(wait)
    return when(wait > 0, wait)


def scale_position(
    wait: ColumnOrName, low: Column | float, high: Column | float
) -> Column:
    """Min-max scale a wait from `low`..`high` to 0..1, clamping at the bounds. Null if the bounds are equal."""
    return try_divide(clamp(wait, low, high) - low, lit(high - low))


def crowd_level(
    wait: ColumnOrName, scale: tuple[int, int] = DAILY_WAIT_SCALE
) -> Column:
    """Return the name of the nearest crowd level. Levels are evenly spaced over `scale`, and ties round up."""
    level_index = round_wait(scale_position(wait, *scale) * (len(CROWD_LEVELS) - 1))
    return nth_word(CROWD_LEVELS, level_index.cast("int"))

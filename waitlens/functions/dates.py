"""Date attributes and display labels for calendar views. Weeks start on Monday."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    dayofyear,
    lit,
    weekday,
    weekofyear,
    when,
    year,
)

from waitlens.functions.clock import two_digits, whole
from waitlens.functions.columns import ColumnOrName, as_column, nth_word
from waitlens.rules import MONTH_NAMES, WEEKDAY_NAMES

ENGLISH_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def iso_week_adjusted(day: ColumnOrName) -> Column:
    """Return the ISO week number, using 0 for January days in the previous year's last week so they sort first."""
    week = weekofyear(day)
    return when((F.month(day) == 1) & (week > 50), 0).otherwise(week)


def monday_week(day: ColumnOrName) -> Column:
    """Return the week number (0 to 53) as the count of Mondays in the year through `day`. Weeks never span years."""
    return whole(dayofyear(day) + 6 - weekday(day), 7).cast("int")


def week_of_month(day: ColumnOrName) -> Column:
    """Return the row (0 to 5) of `day` in its month's calendar grid. Row 0 contains the first of the month."""
    return whole(dayofmonth(day) + 5 - weekday(day), 7).cast("int")


def month_name(month: ColumnOrName, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the display name of a month number (1 to 12)."""
    return nth_word(names, as_column(month) - 1)


def weekday_name(day: ColumnOrName, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Return the display name of a date's weekday. `names` must start with Monday."""
    return nth_word(names, weekday(day))


def day_month_label(day: ColumnOrName) -> Column:
    """Format a date as day and month without padding, such as `7/3` for 7 March."""
    return concat(dayofmonth(day), lit("/"), F.month(day))


def day_wait_label(day: ColumnOrName, wait: ColumnOrName) -> Column:
    """Format a two-line calendar cell label: the zero-padded day, then the wait time, such as `35m`."""
    return concat(two_digits(dayofmonth(day)), lit("\n"), wait, lit("m"))


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return the date parts used to group and sort a crowd calendar, as a mapping for `withColumns`."""
    return {
        "year": year(day),
        "month": F.month(day),
        "day": dayofmonth(day),
        "day_of_week": weekday_name(day, ENGLISH_WEEKDAYS),
        "week_of_year": iso_week_adjusted(day),
    }

"""Parse the manually maintained operating calendar and filter readings against it.

A day may have multiple entries. A reading is within operating hours if any entry covers it, and
overlapping entries never duplicate readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, greatest

from waitlens.functions.parsing import parse_time_of_day
from waitlens.operators.frames import compute_once

_OPEN_HOURS_CONDITION = "park_id = open_park AND local_date = open_date AND time_of_day BETWEEN opens AND closes"


def parse_calendar_times(calendar: DataFrame) -> DataFrame:
    """Add `opens` and `closes` as times of day; each is null unless its source string is a valid `HH:mm:ss`."""
    return compute_once(
        calendar,
        opens=parse_time_of_day("park_opening_time", require_seconds=True),
        closes=parse_time_of_day("park_closing_time", require_seconds=True),
    )


def aggregate_calendar_days(calendar: DataFrame) -> DataFrame:
    """Aggregate the calendar to one row per park and `local_date`.

    `calendar_open` is true if any entry is marked open, else false if any is marked closed, else null.
    """
    dated = calendar.filter("cal_date IS NOT NULL").withColumnRenamed(
        "cal_date", "local_date"
    )
    return dated.groupBy("park_id", "local_date").agg(
        bool_or("park_open").alias("calendar_open")
    )


def filter_open_days(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep rows whose `local_date` is marked open; days missing from the calendar are dropped."""
    open_days = calendar.filter("park_open").selectExpr(
        "park_id", "cal_date AS local_date"
    )
    return readings.join(open_days, ["park_id", "local_date"], "left_semi")


def _get_open_intervals(calendar: DataFrame) -> DataFrame:
    """Return the calendar's open intervals, excluding entries with invalid times or hours that cross midnight."""
    valid = parse_calendar_times(
        calendar.filter("park_open AND cal_date IS NOT NULL")
    ).filter("opens <= closes")
    return valid.selectExpr(
        "park_id AS open_park", "cal_date AS open_date", "opens", "closes"
    )


def filter_operating_hours(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep localized readings taken on an open day from opening to closing time inclusive."""
    return readings.join(
        _get_open_intervals(calendar), expr(_OPEN_HOURS_CONDITION), "left_semi"
    )


def with_calendar_verdict(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `calendar_verdict`: the reason `filter_operating_hours` would drop a reading, or null if it is kept.

    Values are `no_calendar` (day not in the calendar), `park_closed` (no open entry) and `outside_hours`.
    """
    # Trim overlaps between a day's intervals so that each reading matches at most one in the join.
    day_window = Window.partitionBy("open_park", "open_date").orderBy("opens", "closes")
    prev_max_close = F.max("closes").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = _get_open_intervals(calendar).withColumn(
        "opens", greatest("opens", prev_max_close + 1)
    )
    days = aggregate_calendar_days(calendar).fillna({"calendar_open": False})
    verdict_sql = """
        CASE WHEN calendar_open IS NULL THEN 'no_calendar'
             WHEN NOT calendar_open THEN 'park_closed'
             WHEN opens IS NULL THEN 'outside_hours' END
    """
    joined = readings.join(days, ["park_id", "local_date"], "left").join(
        intervals, expr(_OPEN_HOURS_CONDITION), "left"
    )
    return joined.withColumn("calendar_verdict", expr(verdict_sql)).drop(
        "calendar_open", *intervals.columns
    )

"""Calendar views of daily wait times. `daily_df` is the output of `daily_waits`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    dayofmonth,
    expr,
    ifnull,
    lit,
    map_from_entries,
    mode,
    struct,
    transform,
    when,
    year,
)

from waitlens.functions.dates import (
    day_month_label,
    day_wait_label,
    monday_week,
    month_name,
    week_of_month,
    weekday_name,
)
from waitlens.functions.waits import crowd_level
from waitlens.rules import MONTH_NAMES

WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
ROWS_PER_MONTH = 6


def _weekday_value(weekday: int, col_name: str) -> Column:
    """Return an aggregate that selects `col_name` for one weekday (Monday is 0) within a week."""
    return expr(f"max({col_name}) FILTER (WHERE weekday(local_date) = {weekday})")


def month_grid(daily_df: DataFrame) -> DataFrame:
    """Pivot daily waits into six week rows of seven days per park and month with data; `days` holds the day numbers."""
    cell_index = week_of_month("local_date") * 7 + F.weekday("local_date")
    cell = struct(dayofmonth("local_date").alias("day"), "wait")
    by_month = daily_df.groupBy(
        "park_id",
        year("local_date").alias("year"),
        F.month("local_date").alias("month"),
    )
    months_df = by_month.agg(
        map_from_entries(collect_list(struct(cell_index, cell))).alias("cells")
    )
    weeks_df = months_df.withColumn(
        "week_row", expr(f"explode(sequence(0, {ROWS_PER_MONTH - 1}))")
    )
    cell_exprs = [f"cells[week_row * 7 + {weekday}]" for weekday in range(7)]
    return weeks_df.withColumn("month_name", month_name("month")).selectExpr(
        "* EXCEPT (cells)",
        *[f"{cell}.wait AS {name}" for cell, name in zip(cell_exprs, WEEKDAY_COLUMNS)],
        f"array({', '.join(cell_exprs)}).day AS days",
    )


def calendar_cells(daily_df: DataFrame) -> DataFrame:
    """Return the month grid in long format: one row per park and day, with its grid position and display labels."""
    return daily_df.select(
        "park_id",
        "local_date",
        month_name(F.month("local_date")).alias("month_name"),
        week_of_month("local_date").alias("week_row"),
        weekday_name("local_date").alias("weekday_name"),
        day_wait_label("local_date", "wait").alias("label"),
        crowd_level("wait").alias("level"),
    )


def _group_by_week(daily_df: DataFrame) -> GroupedData:
    return daily_df.groupBy(
        "park_id",
        year("local_date").alias("year"),
        monday_week("local_date").alias("week"),
    )


def year_grid(daily_df: DataFrame) -> DataFrame:
    """Pivot daily waits into one row of seven days per park, year and week with data; `labels` holds the dates."""
    wait_cols = [
        _weekday_value(weekday, "wait").alias(name)
        for weekday, name in enumerate(WEEKDAY_COLUMNS)
    ]
    dates = array(*[_weekday_value(weekday, "local_date") for weekday in range(7)])
    labels = transform(dates, lambda day: ifnull(day_month_label(day), lit("")))
    return _group_by_week(daily_df).agg(*wait_cols, labels.alias("labels"))


def dominant_month(daily_df: DataFrame) -> DataFrame:
    """Return `data_days` and the most frequent `month` per park, year and week. Ties go to the earlier month."""
    month = mode(F.month("local_date"), deterministic=True)
    return _group_by_week(daily_df).agg(
        count("*").cast("int").alias("data_days"), month.alias("month")
    )


def with_month_labels(weeks_df: DataFrame) -> DataFrame:
    """Add a `label` to the output of `dominant_month`: the month name, set only on each month's last week."""
    last_week = F.max("week").over(Window.partitionBy("park_id", "year", "month"))
    label = month_name("month", [name.upper() for name in MONTH_NAMES])
    return weeks_df.withColumn("label", when(col("week") == last_week, label))

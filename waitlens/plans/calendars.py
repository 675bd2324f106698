"""Crowd calendars and trends, computed from the fact table or the curated history.

Calendars cover all parks and years unless filtered by `park_id` or `year`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.analytics import calendars, crowds
from waitlens.jobs import crowd_calendar
from waitlens.plans.inputs import load_daily_waits, load_local_readings, load_park_rows
from waitlens.sources.tables import TableReader


def daily_average(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the mean wait per park and local date, with date attributes."""
    return crowds.daily_average(
        load_daily_waits(TableReader(spark, folder), park_id, year)
    )


def open_day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each curated park's mean wait across its listed rides, for the days it was open."""
    tables = TableReader(spark, folder)
    return crowds.open_day_waits(
        load_local_readings(tables), tables["rides"], tables["park_calendar"]
    )


def month_grid(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return each month's daily waits as a six-week calendar grid."""
    return calendars.month_grid(
        load_daily_waits(TableReader(spark, folder), park_id, year)
    )


def calendar_cells(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return each day's position in the month grid, with its display label and crowd level."""
    return calendars.calendar_cells(
        load_daily_waits(TableReader(spark, folder), park_id, year)
    )


def crowd_levels(
    spark: SparkSession, folder: str, year: int = 2025, park_id: int | None = None
) -> DataFrame:
    """Return daily crowd levels on the fixed scale for `year`, falling back to the park's latest year."""
    return crowds.crowd_levels(
        load_daily_waits(TableReader(spark, folder), park_id), year
    )


def quartile_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each day by its park's wait time quartiles."""
    tables = TableReader(spark, folder)
    return crowds.quartile_calendar(load_local_readings(tables), tables["rides"])


def weekday_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each park's months and weekdays from quietest to busiest."""
    return crowds.weekday_seasonality(load_daily_waits(TableReader(spark, folder)))


def crowd_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily waits with trailing moving averages and the wait on the same weekday a year earlier."""
    return crowds.crowd_trend(load_daily_waits(TableReader(spark, folder)))


def day_vs_typical(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hour's wait with the park's historical baseline for that hour."""
    return crowds.day_vs_typical(load_local_readings(TableReader(spark, folder)))


def percentile_crowd_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Score each day in the curated history against its park's percentiles."""
    scored_days, _ = crowd_calendar.percentile_crowd_calendar(
        TableReader(spark, folder)["curated_waits"]
    )
    return scored_days


def _get_curated_daily_waits(
    tables: TableReader, park_id: int | None, year: int | None
) -> DataFrame:
    daily_waits = crowds.curated_daily_waits(
        load_park_rows(tables, "curated_waits", park_id)
    )
    return (
        daily_waits
        if year is None
        else crowds.filter_period(daily_waits, year, fallback=False).drop("fell_back")
    )


def year_grid(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return each year of the curated history as a week-by-weekday grid."""
    return calendars.year_grid(
        _get_curated_daily_waits(TableReader(spark, folder), park_id, year)
    )


def week_month_labels(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return each week's dominant month in the year grid, and which weeks display a month label."""
    daily_waits = _get_curated_daily_waits(TableReader(spark, folder), park_id, year)
    return calendars.with_month_labels(calendars.dominant_month(daily_waits))

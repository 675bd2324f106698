"""Plans for the dashboard's selectors, ride profiles and single-day views.

Views cover all parks and days unless filtered by `park_id` or local `day`. `width` is the bucket size in minutes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waitlens.analytics import heatmaps, pickers, profiles
from waitlens.plans.inputs import load_local_readings
from waitlens.sources.tables import TableReader


def list_parks(spark: SparkSession, folder: str) -> DataFrame:
    """List the parks that have readings, with their display order and time zones."""
    tables = TableReader(spark, folder)
    return pickers.list_parks(tables["observations"], tables["parks"])


def selector_values(
    spark: SparkSession, folder: str, park_id: int | None = None
) -> DataFrame:
    """Return the years and ride names that have data for each park."""
    tables = TableReader(spark, folder)
    return pickers.selector_values(
        load_local_readings(tables, park_id), tables["ride_aliases"]
    )


def hourly_profile(
    spark: SparkSession, folder: str, park_id: int | None = None
) -> DataFrame:
    """Compute the mean wait per ride and local hour."""
    tables = TableReader(spark, folder)
    return profiles.hourly_profile(
        load_local_readings(tables, park_id), tables["ride_aliases"]
    )


def peak_hours(
    spark: SparkSession, folder: str, park_id: int | None = None
) -> DataFrame:
    """Return the hourly profile with each ride's three busiest hours flagged."""
    return profiles.peak_hours(hourly_profile(spark, folder, park_id))


def day_heatmap(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    day: date | None = None,
    width: int | None = None,
) -> DataFrame:
    """Aggregate waits by day, ride and time bucket (15, 30 and 60 minutes by default), flagging downtime."""
    tables = TableReader(spark, folder)
    bucket_widths = heatmaps.HEATMAP_WIDTHS if width is None else [width]
    return heatmaps.day_heatmap(
        load_local_readings(tables, park_id, day), tables["ride_aliases"], bucket_widths
    )


def heatmap_by_ride(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    day: date | None = None,
    width: int = 60,
) -> DataFrame:
    """Pivot each day's heatmap to one row per ride and one column per time bucket (hourly by default)."""
    tables = TableReader(spark, folder)
    return heatmaps.heatmap_by_ride(
        load_local_readings(tables, park_id, day), tables["ride_aliases"], width
    )


def heatmap_by_time(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    day: date | None = None,
    width: int = 30,
) -> DataFrame:
    """Return each day's heatmap with one row per time bucket (30 minutes by default) and an array of ride waits."""
    tables = TableReader(spark, folder)
    return heatmaps.heatmap_by_time(
        load_local_readings(tables, park_id, day), tables["ride_aliases"], width
    )


def intraday_curve(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Compute the mean wait per park, local date and minute."""
    return heatmaps.intraday_curve(
        load_local_readings(TableReader(spark, folder), park_id, day)
    )


def latest_day_readings(
    spark: SparkSession,
    folder: str,
    park_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the readings for each park's latest local date, or for the given park and day."""
    return heatmaps.day_readings(
        load_local_readings(TableReader(spark, folder)), park_id, day
    )

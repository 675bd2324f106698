"""Plans that analyze ride operations and wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.analytics import correlation, operations, profiles
from waitlens.models.cells import aggregate_hourly_waits
from waitlens.plans.inputs import load_local_readings
from waitlens.sources.tables import TableReader


def downtime_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each downtime episode with its start, end and duration."""
    return operations.downtime_episodes(load_local_readings(TableReader(spark, folder)))


def ride_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listed ride's monthly uptime as a fraction of its readings during operating hours."""
    tables = TableReader(spark, folder)
    return operations.ride_availability(
        load_local_readings(tables), tables["rides"], tables["park_calendar"]
    )


def infer_operating_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Infer operating hours from the readings and compare them with the manually maintained calendar."""
    tables = TableReader(spark, folder)
    return operations.infer_operating_hours(
        load_local_readings(tables), tables["park_calendar"]
    )


def time_weighted_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-weighted mean wait per ride and day."""
    tables = TableReader(spark, folder)
    return operations.time_weighted_wait(tables["observations"], tables["parks"])


def land_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up waits by ride, land (themed area) and park."""
    tables = TableReader(spark, folder)
    return profiles.land_rollup(tables["observations"], tables["rides"])


def busiest_rides_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top four rides by wait per park and month, with their rank in the previous month."""
    tables = TableReader(spark, folder)
    return profiles.busiest_rides_monthly(
        load_local_readings(tables), tables["ride_aliases"]
    )


def approx_wait_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate wait percentiles per ride and local hour."""
    return profiles.wait_percentiles(load_local_readings(TableReader(spark, folder)))


def ride_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of hourly waits between rides in the same park."""
    return correlation.ride_correlation(
        aggregate_hourly_waits(load_local_readings(TableReader(spark, folder)))
    )

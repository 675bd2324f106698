"""Plans that fit models to the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waitlens.models import clusters, crowd_index, forecasts
from waitlens.plans.inputs import load_local_readings
from waitlens.sources.tables import TableReader

# Forecast models are trained on earlier dates and evaluated from this date onward.
HOLD_OUT_FROM = date(2026, 4, 1)


def adjusted_crowd_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily crowd index that is robust to closures of popular rides."""
    return crowd_index.adjusted_crowd_index(
        load_local_readings(TableReader(spark, folder))
    )


def wait_forecast(
    spark: SparkSession, folder: str, cutoff: date = HOLD_OUT_FROM
) -> DataFrame:
    """Return predicted and actual waits per ride, date and hour for the holdout period."""
    tables = TableReader(spark, folder)
    return forecasts.wait_forecast(
        load_local_readings(tables), tables["parks"], cutoff
    ).predictions


def next_hour_forecast(
    spark: SparkSession, folder: str, cutoff: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict each hourly wait in the holdout period from earlier readings on the same day."""
    return forecasts.next_hour_forecast(
        load_local_readings(TableReader(spark, folder)), cutoff
    ).predictions


def crowd_day_forecast(
    spark: SparkSession, folder: str, cutoff: date = HOLD_OUT_FROM
) -> DataFrame:
    """Return predicted and actual mean waits per park and date for the holdout period."""
    tables = TableReader(spark, folder)
    return forecasts.crowd_day_forecast(
        load_local_readings(tables), tables["parks"], cutoff
    ).predictions


def ride_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group rides into four clusters by their intraday wait profiles."""
    return clusters.cluster_profiles(
        clusters.build_ride_profiles(load_local_readings(TableReader(spark, folder)))
    ).rides

"""Mean wait aggregates used for model training. Only waits from 1 minute up to the outlier limit are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from waitlens.operators.filters import (
    drop_incomplete,
    filter_local_hours,
    filter_wait_range,
)
from waitlens.rules import MAX_WAIT


def filter_valid_waits(readings: DataFrame) -> DataFrame:
    """Keep localized readings with a positive, in-range wait and a non-null `ride_id`."""
    return drop_incomplete(filter_wait_range(readings, low=1), "ride_id")


def aggregate_hourly_waits(readings: DataFrame) -> DataFrame:
    """Compute the mean (`actual_wait`) and last (`closing_wait`) wait per ride, local date and charted hour."""
    # If several readings share the hour's latest timestamp, break the tie by the longest wait.
    closing_wait = expr(
        f"max_by(wait_time, time_of_day * {MAX_WAIT + 1} + wait_time) AS closing_wait"
    )
    by_ride_hour = filter_local_hours(filter_valid_waits(readings)).groupBy(
        "park_id", "ride_id", "local_date", "local_hour"
    )
    return by_ride_hour.agg(avg("wait_time").alias("actual_wait"), closing_wait)


def aggregate_daily_waits(readings: DataFrame) -> DataFrame:
    """Compute the mean wait across all rides (`actual_wait`) per park and local date."""
    by_park_day = filter_wait_range(readings, low=1).groupBy("park_id", "local_date")
    return by_park_day.agg(avg("wait_time").alias("actual_wait"))

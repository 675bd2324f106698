"""The quarter-hour rollup, and the dashboard views it can serve without scanning the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from waitlens.analytics.heatmaps import heatmap_from_sums
from waitlens.analytics.profiles import means_by_display_name
from waitlens.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    floor_to,
    make_local_time,
    whole,
)
from waitlens.functions.waits import round_wait
from waitlens.operators.filters import filter_local_hours
from waitlens.schemas import DATE, LONG, STRING, schema

ROLLUP_KEY_SCHEMA = schema(
    park_id=LONG, ride_name=STRING, local_date=DATE, time_of_day=LONG
)
ROLLUP_SUMS_SCHEMA = schema(
    readings=LONG,
    wait_count=LONG,
    wait_sum=LONG,
    positive_count=LONG,
    positive_sum=LONG,
)
ROLLUP_SCHEMA = schema(ROLLUP_KEY_SCHEMA, ROLLUP_SUMS_SCHEMA)


def quarter_hour_sums(readings: DataFrame) -> DataFrame:
    """Return counts and sums of all waits and of positive waits, per park, ride name and local quarter hour.

    Ride names are kept as stored, so a new alias rule takes effect without rebuilding the rollup.
    """
    bucketed = readings.withColumn("time_of_day", floor_to("time_of_day", QUARTER_HOUR))
    return bucketed.groupBy(*ROLLUP_KEY_SCHEMA.names).agg(
        expr("count(*) AS readings"),
        expr("count(wait_time) AS wait_count"),
        expr("sum(ifnull(wait_time, 0)) AS wait_sum"),
        expr("count_if(wait_time > 0) AS positive_count"),
        expr("sum(greatest(wait_time, 0)) AS positive_sum"),
    )


def with_bucket_start(rollup: DataFrame) -> DataFrame:
    """Combine the rollup's `local_date` and `time_of_day` into the wall-clock timestamp `bucket_start`."""
    bucket_start = make_local_time("local_date", "time_of_day").alias("bucket_start")
    return rollup.select(
        "park_id", "ride_name", bucket_start, *ROLLUP_SUMS_SCHEMA.names
    )


def _with_local_hour(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn("local_hour", whole("time_of_day", HOUR).cast("int"))


def hourly_profile_from(rollup: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute `hourly_profile` from the rollup instead of the readings."""
    return means_by_display_name(
        filter_local_hours(_with_local_hour(rollup)), aliases, "local_hour"
    )


def daily_waits_from_rollup(rollup: DataFrame) -> DataFrame:
    """Compute `daily_waits` from the rollup instead of the readings."""
    grouped_by_day = rollup.filter("positive_count > 0").groupBy(
        "park_id", "local_date"
    )
    reading_count = F.sum("positive_count")
    return grouped_by_day.agg(
        round_wait(F.sum("positive_sum") / reading_count).alias("wait"),
        reading_count.alias("readings"),
    )


def day_heatmap_from_rollup(rollup: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute `day_heatmap` from the rollup instead of the readings."""
    return heatmap_from_sums(_with_local_hour(rollup), aliases)

"""Ride and park uptime analytics. `readings` are localized observations; see `localize_observations`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    month,
    when,
    year,
)

from waitlens.functions.clock import (
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    floor_timestamp,
    floor_to,
    make_local_time,
)
from waitlens.functions.waits import is_running, is_stopped, round_wait
from waitlens.operators.filters import (
    drop_incomplete,
    filter_local_hours,
    filter_positive_wait,
)
from waitlens.operators.local_time import localize
from waitlens.operators.opening_hours import (
    aggregate_calendar_days,
    filter_operating_hours,
)
from waitlens.operators.rides import filter_rides
from waitlens.operators.series import with_lag_and_lead
from waitlens.rules import MAX_WAIT


def downtime_episodes(readings: DataFrame) -> DataFrame:
    """Return downtime episodes: consecutive 15-minute buckets where a ride's rounded mean wait is at most 0.

    A bucket without readings ends an episode. `ran_before` and `ran_after` flag whether the ride was running
    in the adjacent buckets, which distinguishes a breakdown from a late start or an early close.
    """
    ride_day_keys = ["park_id", "ride_id", "local_date"]
    buckets = (
        filter_local_hours(drop_incomplete(readings, "ride_id", "wait_time"))
        .groupBy(*ride_day_keys, floor_to("time_of_day", QUARTER_HOUR).alias("start"))
        .agg(is_stopped(round_wait(avg("wait_time"))).alias("stopped"))
        .withColumn("end", col("start") + QUARTER_HOUR)
    )
    ride_day_window = Window.partitionBy(*ride_day_keys).orderBy("start")
    # Gaps and islands: start time and stopped-bucket count advance together, so their difference is the episode id.
    flagged_buckets = buckets.withColumns(
        {
            "episode": col("start")
            - count_if("stopped").over(ride_day_window) * QUARTER_HOUR,
            "follows": equal_null(lag("end").over(ride_day_window), "start"),
            "precedes": equal_null(lead("start").over(ride_day_window), "end"),
        }
    )
    return (
        flagged_buckets.filter("stopped")
        .groupBy(*ride_day_keys, "episode")
        .agg(
            make_local_time("local_date", F.min("start")).alias("started_at"),
            make_local_time("local_date", F.max("end")).alias("ended_at"),
            expr(f"int((max(end) - min(start)) div {MINUTE}) AS minutes"),
            min_by("follows", "start").alias("ran_before"),
            max_by("precedes", "start").alias("ran_after"),
        )
        .drop("local_date", "episode")
    )


def ride_availability(
    readings: DataFrame, rides: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each listed ride's monthly availability: the share of operating-hours readings where it was running."""
    operating_readings = filter_operating_hours(filter_rides(readings, rides), calendar)
    daily_counts = operating_readings.groupBy("park_id", "ride_id", "local_date").agg(
        count("*").alias("day_readings"), count_if(is_running()).alias("day_running")
    )
    counts_with_month = daily_counts.withColumns(
        {"year": year("local_date"), "month": month("local_date")}
    )
    return counts_with_month.groupBy("park_id", "ride_id", "year", "month").agg(
        F.sum("day_readings").alias("readings"),
        F.sum("day_running").alias("running"),
        expr("sum(day_running) / sum(day_readings) AS availability"),
        expr("count_if(day_running = 0) AS days_down"),
    )


def infer_operating_hours(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Infer daily opening and closing times from the readings and left join the operating calendar.

    A park counts as open in a 15-minute bucket when at least two rides are running with a plausible wait,
    since a single ride could be a stuck feed.
    """
    running_ride_id = when(
        is_running() & (col("wait_time") <= MAX_WAIT), col("ride_id")
    )
    buckets = (
        drop_incomplete(readings, "ride_id")
        .groupBy(
            "park_id",
            "local_date",
            floor_to("time_of_day", QUARTER_HOUR).alias("start"),
        )
        .agg((F.min(running_ride_id) < F.max(running_ride_id)).alias("active"))
    )
    active_start = when(col("active"), col("start"))
    inferred_hours = buckets.groupBy("park_id", "local_date").agg(
        isnotnull(F.min(active_start)).alias("seen_open"),
        make_local_time("local_date", F.min(active_start)).alias("opened_at"),
        make_local_time("local_date", F.max(active_start) + QUARTER_HOUR).alias(
            "closed_at"
        ),
    )
    return inferred_hours.join(
        aggregate_calendar_days(calendar), ["park_id", "local_date"], "left"
    )


def time_weighted_wait(
    observations: DataFrame, parks: DataFrame, max_gap_seconds: int = 900
) -> DataFrame:
    """Return each ride's time-weighted daily mean wait.

    Each reading is weighted by the time until the next one, capped at `max_gap_seconds`, so polling bursts
    and duplicate loads do not skew the mean.
    """
    complete_rows = drop_incomplete(
        observations, "park_id", "ride_id", "timestamp_utc", "wait_time"
    )
    deduplicated = complete_rows.groupBy(
        "park_id",
        "ride_id",
        floor_timestamp("timestamp_utc", SECOND).alias("second_utc"),
    ).agg(F.max("wait_time").alias("wait_time"))
    with_gaps = with_lag_and_lead(
        deduplicated,
        ["park_id", "ride_id"],
        "second_utc",
        "wait_time",
        max_gap_seconds * SECOND,
    )
    with_durations = filter_positive_wait(with_gaps).selectExpr(
        "*", f"ifnull(next_gap div {SECOND}, {max_gap_seconds:d}) AS held"
    )
    return (
        localize(with_durations, parks, "second_utc")
        .groupBy("park_id", "ride_id", "local_date")
        .agg(
            F.sum("held").alias("covered_seconds"),
            expr("sum(double(wait_time) * held) / sum(held) AS weighted_wait"),
        )
    )

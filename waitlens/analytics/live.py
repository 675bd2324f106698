"""Live views of each park, based on its latest snapshot.

If that snapshot is invalid, the park shows no rides: falling back to an older one would report stale waits as current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    row_number,
)

from waitlens.functions.text import title_case
from waitlens.functions.waits import is_running, ride_status
from waitlens.operators.filters import drop_incomplete, filter_positive_wait
from waitlens.operators.local_time import localize
from waitlens.operators.rides import filter_allowed_rides, with_allowed_flag
from waitlens.operators.snapshots import flatten_snapshots, get_latest_snapshots


def current_rides(snapshots: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the ride entries of each park's latest snapshot, excluding unlisted rides in curated parks."""
    return filter_allowed_rides(
        flatten_snapshots(get_latest_snapshots(snapshots)), rides
    )


def _rank_entries(current_df: DataFrame, *order_by: Column) -> DataFrame:
    """Rank each park's entries by `order_by`, then by feed order. Each window partition holds a single snapshot."""
    rank_window = Window.partitionBy("park_id").orderBy(*order_by, "position")
    return current_df.withColumn("position", row_number().over(rank_window))


def feed_board(current_df: DataFrame) -> DataFrame:
    """Rank `current_rides` in feed order and add a `really_open` flag."""
    columns = [
        "park_id",
        "position",
        "collected_at",
        "ride_id",
        "ride_name",
        "wait_time",
    ]
    return _rank_entries(current_df).select(*columns, is_running().alias("really_open"))


def status_board(current_df: DataFrame) -> DataFrame:
    """Rank `current_rides` for display, running rides first and then by descending wait, and add a status label."""
    flagged_df = current_df.withColumn("really_open", is_running())
    return _rank_entries(
        flagged_df, desc("really_open"), desc_nulls_last("wait_time")
    ).select(
        "park_id",
        "position",
        "ride_id",
        title_case("ride_name").alias("display_name"),
        "wait_time",
        "really_open",
        ride_status().alias("status"),
    )


def longest_queues(current_df: DataFrame, top_n: int = 4) -> DataFrame:
    """Return each park's `top_n` longest waits among the `current_rides` that the feed flags as open."""
    ranked_df = _rank_entries(
        current_df.filter("is_open"),
        desc_nulls_last("wait_time"),
        asc_nulls_last("ride_id"),
    )
    return ranked_df.filter(col("position") <= top_n).select(
        "park_id", "position", "ride_id", "ride_name", "wait_time"
    )


def open_closed_counts(snapshots: DataFrame, rides: DataFrame) -> DataFrame:
    """Count running and non-running rides per park. Both counts are 0 if the latest snapshot is invalid."""
    entries_df = with_allowed_flag(
        flatten_snapshots(get_latest_snapshots(snapshots), keep_empty=True), rides
    )
    is_allowed_entry = expr("allowed AND position IS NOT NULL")
    running = is_running()
    return entries_df.groupBy("park_id", "collected_at").agg(
        count_if(is_allowed_entry & running).alias("open_rides"),
        count_if(is_allowed_entry & ~running).alias("closed_rides"),
    )


def live_vs_typical(
    current_df: DataFrame, readings: DataFrame, parks: DataFrame
) -> DataFrame:
    """Compare each running ride's live wait with its historical waits for the same local hour.

    `share_longer` is the fraction of past waits that were longer, so a value near 1 means an unusually short wait.
    """
    join_keys = ["park_id", "ride_id", "local_hour"]
    running_df = localize(
        drop_incomplete(current_df, "ride_id").filter(is_running()),
        parks,
        "collected_at",
    )
    live_df = running_df.groupBy(*join_keys).agg(F.max("wait_time").alias("live_wait"))
    # Pre-aggregate history to a count per distinct wait to reduce the data that is shuffled and joined.
    history_df = (
        filter_positive_wait(readings)
        .groupBy(*join_keys, "wait_time")
        .agg(count("*").alias("seen"))
    )
    return (
        live_df.join(history_df, join_keys, "left")
        .groupBy(*join_keys, "live_wait")
        .agg(
            expr("ifnull(sum(seen), 0) AS history_rows"),
            expr("sum(double(wait_time) * seen) / sum(seen) AS typical_wait"),
            expr("sum(if(wait_time > live_wait, seen, 0)) / sum(seen) AS share_longer"),
        )
    )

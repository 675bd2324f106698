"""Streaming jobs that incrementally maintain the dashboard's materialized views.

None uses a watermark: a reading that is a month late still updates the day it belongs to. Spark's state store is
used where state stays small (a row per park, or per park and day). Where it would grow with the readings, the
target table holds the state, and each micro-batch reads back only the part that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide
from pyspark.sql.streaming import StreamingQuery

from waitlens.analytics.live import feed_board
from waitlens.functions.clock import QUARTER_HOUR, floor_timestamp
from waitlens.functions.waits import is_stopped, round_wait
from waitlens.operators.aliases import with_display_name
from waitlens.operators.filters import filter_local_hours, filter_positive_wait
from waitlens.operators.local_time import localize_observations
from waitlens.operators.rides import filter_allowed_rides
from waitlens.operators.snapshots import flatten_snapshots, get_latest_per_park
from waitlens.schemas import DATE, BOOLEAN, TIMESTAMP, INT, LONG, STRING, schema
from waitlens.scratch import materialize
from waitlens.sources.loads import UpsertTable
from waitlens.streaming.runner import Run

LIVE_BOARD = schema(
    park_id=LONG,
    position=INT,
    collected_at=TIMESTAMP,
    ride_id=LONG,
    ride_name=STRING,
    wait_time=LONG,
    really_open=BOOLEAN,
)
DAILY_AVERAGE = schema(
    park_id=LONG, local_date=DATE, readings=LONG, wait=LONG, latest_reading=TIMESTAMP
)
BUCKET_KEY = schema(park_id=LONG, name=STRING, window_start=TIMESTAMP)
BUCKET_SUMS = schema(BUCKET_KEY, readings=LONG, wait_count=LONG, wait_sum=LONG)


def board_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for `maintain_live_board`; an upsert replaces all of a park's rows."""
    return UpsertTable(spark, path, LIVE_BOARD, group=["park_id"])


def maintain_live_board(
    snapshots: DataFrame, rides: DataFrame, table: UpsertTable, config: Run
) -> StreamingQuery:
    """Upsert each park's board from its latest response, even when responses arrive out of order."""

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        latest = materialize(batch_df, "newest-responses")
        table.upsert(
            feed_board(filter_allowed_rides(flatten_snapshots(latest), rides)),
            load_name,
            groups=latest,
        )

    return config.into(
        table, get_latest_per_park(snapshots), write_batch, mode="update"
    )


def daily_average_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for `maintain_daily_average`."""
    return UpsertTable(spark, path, DAILY_AVERAGE, group=["park_id", "local_date"])


def maintain_daily_average(
    observations: DataFrame, parks: DataFrame, table: UpsertTable, config: Run
) -> StreamingQuery:
    """Maintain each park's mean positive wait per local day, upserting only the days that a batch changes."""
    positive_waits = filter_positive_wait(localize_observations(observations, parks))
    daily = positive_waits.groupBy("park_id", "local_date").agg(
        count("*").alias("readings"),
        round_wait(avg("wait_time")).alias("wait"),
        F.max("timestamp_utc").alias("latest_reading"),
    )
    return config.into(
        table,
        daily,
        lambda df, load_name: table.upsert(materialize(df, "days"), load_name),
        mode="update",
    )


def bucket_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for `maintain_buckets`; use `compute_bucket_means` to convert its sums to means."""
    return UpsertTable(
        spark,
        path,
        BUCKET_SUMS,
        group=["park_id", "window_start"],
        time_column="window_start",
    )


def assign_reading_buckets(
    observations: DataFrame, parks: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the 15-minute bucket key and `wait_time` of each reading within the charted hours."""
    readings = with_display_name(
        filter_local_hours(localize_observations(observations, parks)), aliases
    )
    window_start = floor_timestamp("timestamp_utc", QUARTER_HOUR).alias("window_start")
    return readings.select("park_id", "name", window_start, "wait_time")


def add_to_buckets(readings: DataFrame, table: UpsertTable, load_name: str) -> int:
    """Add `assign_reading_buckets` output to the stored sums, once per `load_name`; return the number of rows written."""
    sums = readings.groupBy(*BUCKET_KEY.names).agg(
        count("*").alias("readings"),
        count("wait_time").alias("wait_count"),
        F.sum("wait_time").alias("wait_sum"),
    )
    return table.accumulate(sums, load_name, BUCKET_KEY.names)


def maintain_buckets(
    observations: DataFrame,
    parks: DataFrame,
    aliases: DataFrame,
    table: UpsertTable,
    config: Run,
) -> StreamingQuery:
    """Maintain the running sums for the heatmap's 15-minute buckets."""
    readings = assign_reading_buckets(observations, parks, aliases)
    return config.into(
        table, readings, lambda df, load_name: add_to_buckets(df, table, load_name)
    )


def compute_bucket_means(sums: DataFrame) -> DataFrame:
    """Compute each heatmap bucket's rounded mean `wait` and `stopped` flag from its stored sums."""
    mean_wait = round_wait(try_divide("wait_sum", "wait_count")).alias("wait")
    return sums.select(*BUCKET_KEY.names, "readings", mean_wait).withColumn(
        "stopped", is_stopped("wait")
    )

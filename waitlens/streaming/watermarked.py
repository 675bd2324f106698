"""Streaming jobs with a lateness threshold that bounds each micro-batch's lookback.

The *watermark* is the maximum event time of previous batches minus the threshold. Spark's built-in watermark
silently drops older rows. The streams that write to tables route those rows to a side table instead, for a later
batch backfill. Their only state is the part of the target table at or after the watermark.

`dedupe_polls_within_watermark` and `compute_tumbling_window_waits` do use Spark's watermark. They are for sinks
that can't be read back, such as a message queue.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, unix_micros, when, window
from pyspark.sql.streaming import StreamingQuery

from waitlens.functions.clock import MINUTE, floor_timestamp
from waitlens.functions.waits import is_stopped, round_wait
from waitlens.operators.aliases import with_display_name
from waitlens.operators.dedupe import (
    READ_ORDER,
    keep_first,
    with_poll_minute,
    anti_join_stored,
)
from waitlens.operators.filters import filter_local_hours
from waitlens.operators.local_time import localize_observations
from waitlens.reports import Report, ObservedMetrics, report
from waitlens.schemas import BOOLEAN, TIMESTAMP, LONG, RAW_POLLS, STRING, schema
from waitlens.scratch import materialize
from waitlens.sources.contents import format_batch_name
from waitlens.sources.loads import AppendOnlyTable
from waitlens.streaming.ingest import MINUTE_KEY
from waitlens.streaming.runner import Run
from waitlens.streaming.views import (
    BUCKET_KEY,
    add_to_buckets,
    bucket_table,
    assign_reading_buckets,
)

TIMED_POLLS = schema(RAW_POLLS, minute_utc=TIMESTAMP)
_BACKFILL_STREAM_NAME = "late-backfill"


@dataclass(frozen=True)
class Target:
    """A stream's target `table` and its side table of rejected rows, `aside`.

    Each rejected row has a `delivery` sequence number, which increases in arrival order but may have gaps.
    """

    table: AppendOnlyTable
    aside: AppendOnlyTable

    @classmethod
    def for_polls(cls, spark: SparkSession, path: str) -> Target:
        """Return the sink for `dedupe_recent_polls`, with its tables under `path`."""
        table = AppendOnlyTable(
            spark,
            f"{path}/polls",
            schema(TIMED_POLLS, backfilled=BOOLEAN),
            "minute_utc",
        )
        return cls(
            table,
            AppendOnlyTable(
                spark, f"{path}/aside", schema(TIMED_POLLS, fate=STRING, delivery=LONG)
            ),
        )

    @classmethod
    def for_buckets(cls, spark: SparkSession, path: str) -> Target:
        """Return the sink for `maintain_recent_buckets`, with its tables under `path`."""
        side_table = AppendOnlyTable(
            spark, f"{path}/aside", schema(BUCKET_KEY, wait_time=LONG, delivery=LONG)
        )
        return cls(bucket_table(spark, f"{path}/buckets"), side_table)

    def watermark(self, lateness: timedelta) -> int | None:
        """Return the watermark in epoch microseconds, or None if the table is empty. Rows before it are late."""
        max_event_time = self.table.contents().newest
        return (
            None
            if max_event_time is None
            else max_event_time - lateness // timedelta(microseconds=1)
        )

    def set_aside(self, df: DataFrame, load_name: str) -> int:
        """Append `df` to the side table with the next `delivery` sequence number."""
        sequence_number = lit(self.aside.contents().last_number + 1).cast("long")
        return self.aside.append(df.withColumn("delivery", sequence_number), load_name)

    def awaiting_backfill(self) -> tuple[DataFrame, str]:
        """Return the rows rejected since the last backfill, and the load name that marks them as processed."""
        offset = self.table.contents().last_batches.get(_BACKFILL_STREAM_NAME, 0)
        contents = self.aside.contents()
        pending = self.aside.pinned(
            load for load in contents.loads if load.number > offset
        )
        return pending.read().filter(col("delivery") > offset), format_batch_name(
            _BACKFILL_STREAM_NAME, contents.last_number
        )


def _is_late(time_column: str, watermark: int | None) -> Column:
    return lit(False) if watermark is None else unix_micros(time_column) < watermark


def dedupe_recent_polls(
    polls: DataFrame, sink: Target, lateness: timedelta, config: Run
) -> StreamingQuery:
    """Deduplicate polls by park, ride and minute of the feed's update time, within the allowed `lateness`.

    Within a batch, the first row in read order is kept. Every other row goes to the side table with the first matching
    rejection reason in `fate`: `incomplete` if park, ride or update time is null, `late` if its minute is before the
    watermark, otherwise `repeated`. Together, the two tables always account for every input row.
    """

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        watermark = sink.watermark(lateness)
        is_incomplete = expr("park_id IS NULL OR id IS NULL OR minute_utc IS NULL")
        is_late = _is_late("minute_utc", watermark)
        deduped = keep_first(
            batch_df.filter(~(is_incomplete | is_late)), MINUTE_KEY.names
        )
        if watermark is not None:
            deduped = anti_join_stored(
                deduped, sink.table.read_loads_since(watermark), MINUTE_KEY.names
            )
        reason = (
            when(is_incomplete, "incomplete")
            .when(is_late, "late")
            .otherwise("repeated")
        )
        rows_rejected = 0

        def write_rejected(written_df: DataFrame) -> None:
            nonlocal rows_rejected
            rows_rejected = sink.set_aside(
                batch_df.exceptAll(written_df.drop("backfilled")).withColumn(
                    "fate", reason
                ),
                load_name,
            )

        # The target table's load marks the batch as committed, so write the rejected rows before it is published.
        rows_appended = sink.table.append(
            deduped.withColumn("backfilled", lit(False)),
            load_name,
            before_publish=write_rejected,
        )
        report(
            "dedupe_recent_polls",
            {"rows_kept": rows_appended, "rows_set_aside": rows_rejected},
        )

    timed_polls = polls.withColumn(
        "minute_utc", floor_timestamp("last_updated_api", MINUTE)
    ).select(*TIMED_POLLS.names)
    return config.into(sink.table, timed_polls, write_batch, side_tables=[sink.aside])


def backfill_late_polls(sink: Target) -> Report:
    """Append the first late poll for each ride-minute missing from the target table, flagged as `backfilled`.

    The table then holds each ride-minute exactly once. Only rows rejected since the last backfill are read, so
    reruns are idempotent. This writes to the stream's target table, so run it while the stream is stopped.
    """
    pending, load_name = sink.awaiting_backfill()
    deduped = keep_first(
        pending.filter("fate = 'late'"), MINUTE_KEY.names, ["delivery", *READ_ORDER]
    )
    observed = ObservedMetrics(deduped, size=count("*"))
    deduped = materialize(observed.rows, "late-polls")
    row_count = observed.result()["size"]
    missing = anti_join_stored(
        deduped, sink.table.read_near(deduped), MINUTE_KEY.names, row_count
    )
    rows_appended = sink.table.append(
        missing.withColumn("backfilled", lit(True)), load_name
    )
    return report(
        "backfill_late_polls",
        {"late_ride_minutes": row_count, "rows_appended": rows_appended},
    )


def get_poll_outcomes(sink: Target) -> DataFrame:
    """Return every received poll with its `fate` (`kept` or a rejection reason) and `backfilled` flag."""
    stored = sink.table.read()
    accepted = stored.withColumn("fate", expr("if(backfilled, 'late', 'kept')"))
    columns = [*TIMED_POLLS.names, "fate"]
    rejected = sink.aside.read().select(*columns)
    is_late = col("fate") == "late"
    # Only late polls are ever backfilled, so the others don't need to be held in memory and compared.
    remaining = (
        rejected.filter(is_late)
        .exceptAll(accepted.filter("backfilled").select(*columns))
        .union(rejected.filter(~is_late))
    )
    return remaining.withColumn("backfilled", lit(False)).unionByName(accepted)


def maintain_recent_buckets(
    observations: DataFrame,
    parks: DataFrame,
    aliases: DataFrame,
    sink: Target,
    lateness: timedelta,
    config: Run,
) -> StreamingQuery:
    """Maintain the heatmap's 15-minute sums; readings whose bucket starts before the watermark go to the side table."""

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        readings = materialize(batch_df, "readings")
        is_late = _is_late("window_start", sink.watermark(lateness))
        sink.set_aside(readings.filter(is_late), load_name)
        add_to_buckets(readings.filter(~is_late), sink.table, load_name)

    return config.into(
        sink.table,
        assign_reading_buckets(observations, parks, aliases),
        write_batch,
        side_tables=[sink.aside],
    )


def backfill_late_buckets(sink: Target) -> Report:
    """Idempotently add each late reading to its bucket. Run this while the stream is stopped."""
    pending, load_name = sink.awaiting_backfill()
    return report(
        "backfill_late_buckets",
        {"buckets_written": add_to_buckets(pending, sink.table, load_name)},
    )


def dedupe_polls_within_watermark(
    polls: DataFrame, delay: str = "2 hours"
) -> DataFrame:
    """Return the first poll to arrive for each park, ride and minute of the feed's update time."""
    return (
        with_poll_minute(polls)
        .withWatermark("minute_utc", delay)
        .dropDuplicates(["park_id", "id", "minute_utc"])
    )


def compute_tumbling_window_waits(
    observations: DataFrame,
    parks: DataFrame,
    aliases: DataFrame,
    minutes: int = 15,
    delay: str = "2 hours",
) -> DataFrame:
    """Compute the rounded mean wait per park, ride name and tumbling window of `minutes`, within the charted hours."""
    readings = localize_observations(
        observations.withWatermark("timestamp_utc", delay), parks
    )
    windowed = (
        with_display_name(filter_local_hours(readings), aliases)
        .groupBy("park_id", "name", window("timestamp_utc", f"{minutes:d} minutes"))
        .agg(count("*").alias("readings"), round_wait(avg("wait_time")).alias("wait"))
    )
    buckets = windowed.selectExpr(
        "park_id", "name", "window.start AS window_start", "readings", "wait"
    )
    return buckets.withColumn("stopped", is_stopped("wait"))

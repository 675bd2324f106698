"""Streaming jobs that append readings.

Duplicates are detected by reading only the part of the target table that overlaps each micro-batch. These
streams therefore accept arbitrarily late rows without holding any state in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from waitlens import folders
from waitlens.functions.clock import make_local_time
from waitlens.operators.adapters import conform_schema
from waitlens.operators.cleaning import clean_polls
from waitlens.operators.dedupe import (
    READING_KEY,
    dedupe_per_minute,
    keep_first,
    with_reading_key,
    anti_join_stored,
)
from waitlens.operators.filters import drop_incomplete
from waitlens.operators.rides import filter_rides
from waitlens.operators.routing import route_files_to_parks
from waitlens.operators.snapshots import explode_entries, parse_snapshots
from waitlens.reports import report
from waitlens.schemas import (
    TIMESTAMP,
    INT,
    ROW_LINEAGE,
    POLL_LINE,
    RAW_POLLS,
    TIMESTAMP_NTZ,
    select_fields,
    schema,
)
from waitlens.scratch import materialize
from waitlens.sources.curated import MONTH_PARTITION_SCHEMA, write_csv
from waitlens.sources.facts import LEDGER_SCHEMAS, FactTable
from waitlens.sources.loads import AppendOnlyTable
from waitlens.sources.loose_csv import (
    describe_files,
    parse_described_files,
    observe_file_counts,
)
from waitlens.sources.tables import Dimensions
from waitlens.streaming.runner import Run

CLEAN_POLLS = schema(
    ROW_LINEAGE,
    select_fields(POLL_LINE, "id", "name", "is_open", "wait_time"),
    local_time=TIMESTAMP_NTZ,
)
MINUTE_KEY = schema(select_fields(RAW_POLLS, "park_id", "id"), minute_utc=TIMESTAMP)
MINUTE_POLLS = schema(
    MINUTE_KEY, select_fields(RAW_POLLS, "name", "wait_time", "last_updated_api")
)


def _filter_new_snapshots(batch_df: DataFrame, table: FactTable) -> DataFrame:
    deduped = batch_df.dropDuplicates(["snapshot_id"])
    ledger = table.ledger("snapshots", LEDGER_SCHEMAS["snapshots"])
    if ledger is None:
        return deduped
    min_id, max_id = batch_df.selectExpr("min(snapshot_id)", "max(snapshot_id)").first()
    return deduped.join(
        ledger.filter(col("snapshot_id").between(min_id, max_id)),
        "snapshot_id",
        "left_anti",
    )


def _write_backup(readings: DataFrame, path: str) -> None:
    """Write a batch's CSV backup, unless a previous attempt already wrote it."""
    spark = readings.sparkSession
    if not folders.exists(spark, path):
        with folders.Draft(spark, path) as staged:
            write_csv(readings, staged.path)
            staged.publish()


def collect_snapshots(
    snapshots: DataFrame,
    parks: DataFrame,
    table: FactTable,
    backup_path: str | None,
    config: Run,
) -> StreamingQuery:
    """Append the entries of incoming feed responses to the fact table, with a CSV backup if `backup_path` is set.

    Each `snapshot_id` is processed once, even if it is redelivered. Bad payloads are counted in the log and
    flagged in the table's `snapshots` ledger.
    """

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        parsed = materialize(
            parse_snapshots(_filter_new_snapshots(batch_df, table)), "responses"
        )
        responses = parsed.selectExpr("snapshot_id", "entries IS NULL AS bad_payload")
        metrics = responses.selectExpr(
            "count(*) AS responses", "count_if(bad_payload) AS bad_payloads"
        ).first()
        if not metrics["responses"]:
            return
        readings = conform_schema(explode_entries(parsed), parks, "collected_at")
        # Write the fact table last, because its load marks the batch as committed.
        if backup_path:
            _write_backup(readings, f"{backup_path}/batch={load_name}")
        rows_appended = table.append(readings, load_name, {"snapshots": responses})
        report(
            "collect_snapshots", {**metrics.asDict(), "rows_appended": rows_appended}
        )

    return config.into(table, snapshots, write_batch)


def merge_poll_files(
    files: DataFrame, parks: DataFrame, table: FactTable, config: Run
) -> StreamingQuery:
    """Deduplicate incoming poll file readings by park, ride and UTC second, and insert those missing from `table`."""
    line_schema = select_fields(
        POLL_LINE, "id", "name", "is_open", "wait_time", "collected_at", "land"
    )

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        routed = route_files_to_parks(batch_df, parks).filter("park_id IS NOT NULL")
        observed = observe_file_counts(
            describe_files(routed.select("file_path", "content", "park_id"))
        )
        polls = drop_incomplete(
            parse_described_files(observed.rows, line_schema), "id", "collected_at"
        )
        readings = with_reading_key(conform_schema(polls, parks, "collected_at"))
        deduped = keep_first(readings, READING_KEY, ["timestamp_utc"])
        rows_appended = table.append_missing(deduped, load_name)
        report(
            "merge_poll_files", {**observed.result(), "rows_appended": rows_appended}
        )

    return config.into(table, files, write_batch)


def minute_poll_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Return the target table for `dedupe_polls`."""
    return AppendOnlyTable(spark, path, MINUTE_POLLS, "minute_utc")


def dedupe_polls(
    polls: DataFrame, table: AppendOnlyTable, config: Run
) -> StreamingQuery:
    """Append the first poll to arrive for each park, ride and minute of the feed's update time."""

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        deduped = dedupe_per_minute(batch_df)
        if table.loads():
            deduped = materialize(deduped, "first-polls")
            deduped = anti_join_stored(
                deduped, table.read_near(deduped), MINUTE_KEY.names, deduped.count()
            )
        table.append(deduped, load_name)

    return config.into(
        table, polls.drop("is_open", "collected_at", "land"), write_batch
    )


def clean_poll_stream(
    polls: DataFrame, dimensions: Dimensions, path: str, config: Run
) -> StreamingQuery:
    """Clean incoming polls and write the remaining rows to Parquet, partitioned by park and local month.

    Spark's file sink keeps its own log of committed files, so nothing else may write to `path`.
    """
    cleaned = clean_polls(
        filter_rides(polls, dimensions.rides, "id"),
        dimensions.parks,
        dimensions.calendar,
    )
    output_df = cleaned.withColumn(
        "local_time", make_local_time("local_date", "time_of_day")
    ).selectExpr(
        *CLEAN_POLLS.names, "year(local_date) AS year", "month(local_date) AS month"
    )
    rebalanced = output_df.hint("rebalance", *MONTH_PARTITION_SCHEMA.names)
    return config.start(
        rebalanced.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*MONTH_PARTITION_SCHEMA.names)
    )


def read_clean_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows committed by `clean_poll_stream`."""
    return (
        spark.read.schema(schema(CLEAN_POLLS, year=INT, month=INT))
        .parquet(path)
        .select(*CLEAN_POLLS.names)
    )

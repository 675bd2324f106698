"""Plans that run each streaming job over an input table until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.operators.dedupe import READING_KEY, with_reading_key
from waitlens.plans.inputs import create_scratch_fact_table
from waitlens.scratch import scratch_path
from waitlens.sources.facts import FactTable
from waitlens.sources.tables import TableReader
from waitlens.streaming import changes, ingest, views
from waitlens.streaming.runner import Run


def _create_scratch_stream_config(spark: SparkSession) -> Run:
    return Run(scratch_path(spark, "progress"))


def stream_collect_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest live-feed snapshots into a new fact table and return its rows."""
    tables = TableReader(spark, folder)
    table = FactTable(spark, scratch_path(spark, "facts"))
    backup_path = scratch_path(spark, "backup")
    ingest.collect_snapshots(
        tables.stream("live_snapshots"),
        tables["parks"],
        table,
        backup_path,
        _create_scratch_stream_config(spark),
    )
    return table.read()


def stream_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming poll files into the fact table and return the appended readings."""
    tables = TableReader(spark, folder)
    table = create_scratch_fact_table(tables)
    ingest.merge_poll_files(
        tables.stream("poll_files"),
        tables["parks"],
        table,
        _create_scratch_stream_config(spark),
    )
    return with_reading_key(table.read_loads()).select(
        *READING_KEY, "ride_name", "wait_time", "is_open"
    )


def stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the poll stream, keeping the first poll to arrive per ride and minute."""
    table = ingest.minute_poll_table(spark, scratch_path(spark, "minute-polls"))
    ingest.dedupe_polls(
        TableReader(spark, folder).stream("raw_polls"),
        table,
        _create_scratch_stream_config(spark),
    )
    return table.read()


def stream_clean_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the cleaning rules to the poll stream and return the polls that pass."""
    tables = TableReader(spark, folder)
    path = scratch_path(spark, "clean-polls")
    ingest.clean_poll_stream(
        tables.stream("raw_polls"),
        tables.dimensions(),
        path,
        _create_scratch_stream_config(spark),
    )
    return ingest.read_clean_polls(spark, path)


def stream_live_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each park's ride status board after processing all live-feed snapshots."""
    tables = TableReader(spark, folder)
    table = views.board_table(spark, scratch_path(spark, "boards"))
    views.maintain_live_board(
        tables.stream("live_snapshots"),
        tables["rides"],
        table,
        _create_scratch_stream_config(spark),
    )
    return table.read()


def stream_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heatmap's mean wait per 15-minute bucket after processing all readings."""
    tables = TableReader(spark, folder)
    table = views.bucket_table(spark, scratch_path(spark, "buckets"))
    observations = tables.stream("observations")
    views.maintain_buckets(
        observations,
        tables["parks"],
        tables["ride_aliases"],
        table,
        _create_scratch_stream_config(spark),
    )
    return views.compute_bucket_means(table.read())


def stream_daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each park's daily mean wait after processing all readings."""
    tables = TableReader(spark, folder)
    table = views.daily_average_table(spark, scratch_path(spark, "days"))
    views.maintain_daily_average(
        tables.stream("observations"),
        tables["parks"],
        table,
        _create_scratch_stream_config(spark),
    )
    return table.read()


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ride status change (stopped or reopened) after processing all polls."""
    status_log = changes.StatusLog.at(spark, scratch_path(spark, "status"))
    changes.track_status_changes(
        TableReader(spark, folder).stream("raw_polls"),
        status_log,
        _create_scratch_stream_config(spark),
    )
    return status_log.read()

"""Plans for loading, maintaining and serving the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waitlens.analytics.rollups import hourly_profile_from, with_bucket_start
from waitlens.jobs import backfill, compact, curate, load, publish, rebuild, rollups
from waitlens.operators.dedupe import READING_KEY
from waitlens.plans.inputs import HISTORY_YEARS, load_sources, create_scratch_fact_table
from waitlens.scratch import scratch_path
from waitlens.sources.jsonl import read_jsonl, write_jsonl
from waitlens.sources.loads import UpsertTable
from waitlens.sources.tables import TableReader


def backfill_curated(
    spark: SparkSession,
    folder: str,
    start: date = date(2026, 4, 9),
    end: date = date(2026, 5, 11),
) -> DataFrame:
    """Backfill the curated parks with cleaned polls and return the appended rows."""
    tables = TableReader(spark, folder)
    table = create_scratch_fact_table(tables)
    backfill.backfill_curated(
        tables["poll_files"], tables.dimensions(), table, start, end
    )
    return table.read_loads()


def backfill_parks(
    spark: SparkSession,
    folder: str,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 5, 11),
) -> DataFrame:
    """Backfill the uncurated parks and return the appended rows."""
    tables = TableReader(spark, folder)
    table = create_scratch_fact_table(tables)
    backfill.backfill_parks(
        tables["poll_files"], tables.dimensions(), table, start, end
    )
    return table.read_loads()


def resume_backfill(
    spark: SparkSession, folder: str, files_per_batch: int = 100
) -> DataFrame:
    """Reload each uncurated park's backfill window and return the appended rows."""
    tables = TableReader(spark, folder)
    table = create_scratch_fact_table(tables)
    backfill.resume_backfill(
        tables["poll_files"],
        tables.dimensions(),
        table,
        files_per_batch=files_per_batch,
    )
    return table.read_loads()


def load_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the curated readings missing from the fact table and return the appended rows."""
    tables = TableReader(spark, folder)
    table = create_scratch_fact_table(tables)
    load.load_incremental(tables["curated_waits"], tables.dimensions(), table)
    return table.read_loads()


def load_through_key_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same rows as `load_incremental`, using stored Bloom filters and an exact check of possible matches."""
    tables = TableReader(spark, folder)
    table = create_scratch_fact_table(tables).keep_key_filters()
    load.load_incremental(tables["curated_waits"], tables.dimensions(), table)
    return table.read_loads()


def rebuild_history(
    spark: SparkSession, folder: str, years: Sequence[int] = HISTORY_YEARS
) -> DataFrame:
    """Run the full pipeline from sources to fact table and return the reconciliation per park and year."""
    tables = TableReader(spark, folder)
    output_path = scratch_path(spark, "rebuild")
    table = create_scratch_fact_table(tables)
    result = rebuild.rebuild_history(
        load_sources(tables),
        tables.dimensions(),
        output_path,
        table,
        years,
        run="trial",
    )
    return result.detail("reconciliation")


def compact_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the fact table and return each reading with its copy count and a flag for conflicting waits."""
    output = compact.CompactionResult.at(spark, scratch_path(spark, "compaction"))
    result = compact.compact_observations(
        create_scratch_fact_table(TableReader(spark, folder)), output
    )
    return result.detail("readings").select(
        *READING_KEY, "copies", "conflict", "ride_name", "wait_time", "is_open"
    )


def curate_all_parks(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the cleaning rules to every park and return the cleaned fact table."""
    tables = TableReader(spark, folder)
    output = curate.CurationResult.at(spark, scratch_path(spark, "curation"))
    curate.curate_all_parks(tables["observations"], tables.dimensions(), output)
    return output.cleaned.read()


def export_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact table as gzipped JSON Lines load files and read them back."""
    path = scratch_path(spark, "export")
    write_jsonl(TableReader(spark, folder)["observations"], path, compression="gzip")
    return read_jsonl(spark, path)


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard views and return the row count per view and park."""
    tables = TableReader(spark, folder)
    output_path = scratch_path(spark, "dashboard")
    result = publish.publish_dashboard(
        tables["observations"],
        tables["live_snapshots"],
        tables.dimensions(),
        output_path,
    )
    return result.detail("manifest")


def _build_rollup_table(tables: TableReader) -> UpsertTable:
    table = rollups.rollup_table(tables.spark, scratch_path(tables.spark, "rollup"))
    rollups.refresh_rollups(
        tables["observations"], tables["parks"], table, arrival="observations"
    )
    return table


def refresh_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table's 15-minute rollup after merging in the poll backup as late-arriving data."""
    tables = TableReader(spark, folder)
    table = _build_rollup_table(tables)
    late_readings = tables["raw_polls"].withColumnsRenamed(
        {"name": "ride_name", "collected_at": "timestamp_utc"}
    )
    rollups.refresh_rollups(late_readings, tables["parks"], table, arrival="raw_polls")
    return with_bucket_start(table.read())


def hourly_profile_from_rollup(
    spark: SparkSession, folder: str, rollup: str | None = None
) -> DataFrame:
    """Compute the hourly profile from the 15-minute rollup at the path `rollup`, without scanning the readings.

    If `rollup` is None, the rollup is first built from the observations.
    """
    tables = TableReader(spark, folder)
    rollup_table = (
        _build_rollup_table(tables)
        if rollup is None
        else rollups.rollup_table(spark, rollup)
    )
    return hourly_profile_from(rollup_table.read(), tables["ride_aliases"])

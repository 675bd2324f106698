"""Data quality audits of the input files, the polls and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.jobs.unify import adapt_recovered_sources
from waitlens.operators.dedupe import dedupe_per_minute
from waitlens.plans.inputs import load_local_readings, load_sources
from waitlens.quality import files, polls, readings
from waitlens.scratch import materialize
from waitlens.sources.tables import TableReader


def poll_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each poll file's CSV dialect, whether it can be loaded, and how many lines are dropped or padded."""
    return files.build_poll_file_audit(TableReader(spark, folder)["poll_files"])


def route_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each poll file's park and date, and whether it falls within that park's backfill window."""
    tables = TableReader(spark, folder)
    return files.build_backfill_plan(tables["poll_files"], tables["parks"])


def curated_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each monthly curated file, including rows stored under the wrong month."""
    return files.curated_file_lineage(TableReader(spark, folder)["curated_waits"])


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each backup file's total rows, deduplicated rows, and deduplicated rows not yet loaded."""
    tables = TableReader(spark, folder)
    raw_polls = tables["raw_polls"]
    deduped = materialize(
        dedupe_per_minute(raw_polls.drop("name", "land")), "unique-polls"
    )
    unloaded = readings.find_unloaded_polls(deduped, tables["observations"])
    return files.build_load_audit(
        None, rows_read=raw_polls, rows_unique=deduped, rows_unloaded=unloaded
    )


def load_operating_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operating calendar with parsed times, flagging entries that would drop a day's readings."""
    return polls.build_calendar_audit(TableReader(spark, folder)["park_calendar"])


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the polls that each cleaning rule removes from each backup file."""
    tables = TableReader(spark, folder)
    return polls.cleaning_funnel(
        tables["raw_polls"], tables["rides"], tables["parks"], tables["park_calendar"]
    )


def feed_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag between the feed's update time and the poll time, per park and day."""
    return polls.compute_feed_staleness(TableReader(spark, folder)["raw_polls"])


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count overlapping and conflicting records across the three recovered sources."""
    tables = TableReader(spark, folder)
    return polls.source_overlap(
        **adapt_recovered_sources(load_sources(tables), tables.dimensions())
    )


def open_flag_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ride's readings that are treated as open under each policy."""
    return readings.compare_open_flag_policies(
        TableReader(spark, folder)["observations"]
    )


def unloaded_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backed-up polls that are missing from the fact table."""
    tables = TableReader(spark, folder)
    return readings.find_unloaded_polls(tables["raw_polls"], tables["observations"])


def local_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report where a fixed UTC-3 offset or the stored `timezone` column would give the wrong local time."""
    return readings.local_time_audit(load_local_readings(TableReader(spark, folder)))


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each park's missing date ranges and how much of each can be backfilled from the poll backup."""
    tables = TableReader(spark, folder)
    return readings.find_collection_gaps(
        load_local_readings(tables),
        tables["raw_polls"],
        tables["parks"],
        tables["park_calendar"],
    )


def wait_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find isolated spikes: readings far above both the previous and the next reading."""
    return readings.wait_spikes(TableReader(spark, folder)["observations"])


def approx_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and approximate distinct reading count per park and month."""
    return readings.estimate_distinct_readings(
        TableReader(spark, folder)["observations"]
    )

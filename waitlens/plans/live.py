"""Views of the stored live-feed snapshots, optionally filtered by `park_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.analytics import live
from waitlens.operators import snapshots
from waitlens.plans.inputs import load_local_readings, load_park_rows
from waitlens.sources.tables import TableReader


def _load_current_rides(tables: TableReader, park_id: int | None) -> DataFrame:
    return live.current_rides(
        load_park_rows(tables, "live_snapshots", park_id), tables["rides"]
    )


def flatten_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each stored snapshot into one row per ride entry."""
    return snapshots.flatten_snapshots(TableReader(spark, folder)["live_snapshots"])


def live_status_board(
    spark: SparkSession, folder: str, park_id: int | None = None
) -> DataFrame:
    """Rank each park's current rides with open rides first, then by descending wait."""
    return live.status_board(_load_current_rides(TableReader(spark, folder), park_id))


def longest_queues(
    spark: SparkSession, folder: str, park_id: int | None = None
) -> DataFrame:
    """Return the four open rides with the longest current waits in each park."""
    return live.longest_queues(_load_current_rides(TableReader(spark, folder), park_id))


def open_closed_counts(
    spark: SparkSession, folder: str, park_id: int | None = None
) -> DataFrame:
    """Count the currently open and closed rides in each park."""
    tables = TableReader(spark, folder)
    return live.open_closed_counts(
        load_park_rows(tables, "live_snapshots", park_id), tables["rides"]
    )


def live_vs_typical(
    spark: SparkSession, folder: str, park_id: int | None = None
) -> DataFrame:
    """Compare each ride's current wait with its historical waits for the same local hour."""
    tables = TableReader(spark, folder)
    return live.live_vs_typical(
        _load_current_rides(tables, park_id),
        load_local_readings(tables, park_id),
        tables["parks"],
    )

"""Incrementally refresh the stored quarter-hour rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.analytics.rollups import (
    ROLLUP_SCHEMA,
    ROLLUP_KEY_SCHEMA,
    quarter_hour_sums,
)
from waitlens.operators.local_time import localize_observations
from waitlens.reports import Report, report
from waitlens.sources.loads import UpsertTable


def rollup_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the quarter-hour rollup table, which is upserted one park-day at a time."""
    return UpsertTable(
        spark,
        path,
        ROLLUP_SCHEMA,
        group=["park_id", "local_date"],
        time_column="local_date",
    )


def refresh_rollups(
    observations: DataFrame, parks: DataFrame, table: UpsertTable, arrival: str
) -> Report:
    """Add new `observations`, including late-arriving ones, to the rollups of the affected park-days.

    `arrival` identifies the batch. A batch that was already applied is skipped, so the refresh is idempotent.
    """
    sums_df = quarter_hour_sums(localize_observations(observations, parks))
    buckets_written = table.accumulate(sums_df, arrival, ROLLUP_KEY_SCHEMA.names)
    return report(
        "refresh_rollups", {"arrival": arrival, "buckets_written": buckets_written}
    )

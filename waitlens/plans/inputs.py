"""Input loaders shared across plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waitlens.analytics.crowds import daily_waits, filter_period
from waitlens.jobs.unify import Sources
from waitlens.operators.filters import filter_local_day
from waitlens.operators.local_time import localize_observations
from waitlens.scratch import scratch_path
from waitlens.sources.facts import FactTable
from waitlens.sources.tables import TableReader

# Years covered by the curated history.
HISTORY_YEARS = (2023, 2024, 2025, 2026)


def load_park_rows(
    tables: TableReader, table_name: str, park_id: int | None = None
) -> DataFrame:
    """Load a table, optionally filtered to one park."""
    return (
        tables[table_name]
        if park_id is None
        else tables[table_name].filter(col("park_id") == park_id)
    )


def load_local_readings(
    tables: TableReader, park_id: int | None = None, day: date | None = None
) -> DataFrame:
    """Load observations in each park's local time. Park and local day filters are pushed down to the scan."""
    readings_df = localize_observations(
        load_park_rows(tables, "observations", park_id), tables["parks"]
    )
    return readings_df if day is None else filter_local_day(readings_df, day)


def load_daily_waits(
    tables: TableReader, park_id: int | None = None, year: int | None = None
) -> DataFrame:
    """Load the rounded mean wait per park and local date. Parks with no data in `year` use their latest year."""
    daily_df = daily_waits(load_local_readings(tables, park_id))
    return daily_df if year is None else filter_period(daily_df, year).drop("fell_back")


def load_sources(tables: TableReader) -> Sources:
    """Load the poll files and the three recovered sources."""
    return Sources(
        tables["poll_files"],
        tables["legacy_export"],
        tables["api_dump"],
        tables["split_export"],
    )


def create_scratch_fact_table(tables: TableReader) -> FactTable:
    """Create a scratch fact table seeded from the observations. Writes to it do not modify the source table."""
    return FactTable(tables.spark, scratch_path(tables.spark, "facts")).start_from(
        tables.path("observations")
    )

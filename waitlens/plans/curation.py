"""Plans that build the curated datasets from raw and recovered sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waitlens.jobs import clean, consolidate, recover, reprocess, unify, validate
from waitlens.operators import adapters, dedupe
from waitlens.plans.inputs import HISTORY_YEARS, load_sources
from waitlens.schemas import ROW_LINEAGE, POLL_LINE
from waitlens.scratch import scratch_path
from waitlens.sources.curated import read_monthly, read_yearly
from waitlens.sources.loose_csv import parse_files
from waitlens.sources.tables import TableReader


def read_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all poll files into a single typed DataFrame."""
    return parse_files(TableReader(spark, folder)["poll_files"], POLL_LINE)


def adapt_legacy_export(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the legacy chart exports to the curated schema."""
    tables = TableReader(spark, folder)
    return adapters.to_curated_layout(
        adapters.adapt_legacy_export(tables["legacy_export"], tables["rides"])
    )


def adapt_api_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the recovered API dumps to the curated schema."""
    tables = TableReader(spark, folder)
    return adapters.to_curated_layout(
        adapters.adapt_api_dump(
            tables["api_dump"], tables["ride_aliases"], tables["parks"]
        )
    )


def adapt_split_export(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the recovered monthly exports to the curated schema, looking up IDs in the rides table."""
    tables = TableReader(spark, folder)
    adapted_df = adapters.adapt_split_export(
        tables["split_export"], tables["ride_aliases"], tables["rides"]
    )
    return adapters.to_curated_layout(adapted_df)


def recover_with_learned_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the recovered monthly exports to the curated schema, using IDs inferred from the API dumps."""
    tables = TableReader(spark, folder)
    recovered_df, _ = recover.recover_with_learned_ids(
        tables["api_dump"], tables["split_export"], tables["ride_aliases"]
    )
    return recovered_df


def dedupe_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the poll backup, keeping the first record per ride and minute."""
    return dedupe.dedupe_per_minute(
        TableReader(spark, folder)["raw_polls"].drop("collected_at", "land")
    )


def clean_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the poll files and return the resulting monthly dataset."""
    tables = TableReader(spark, folder)
    store_path = scratch_path(spark, "monthly")
    clean.clean_monthly(tables["poll_files"], tables.dimensions(), store_path)
    return read_monthly(spark, store_path).drop("year", "month")


def unify_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the poll files with the recovered sources and return the resulting monthly dataset."""
    tables = TableReader(spark, folder)
    store_path = scratch_path(spark, "monthly")
    unify.unify_sources(load_sources(tables), tables.dimensions(), store_path)
    return read_monthly(spark, store_path).drop("year", "month")


def replace_months(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess the months covered by the poll backup and return a monthly summary of the curated history."""
    tables = TableReader(spark, folder)
    store_path = scratch_path(spark, "monthly")
    reprocess.import_curated(tables["curated_waits"], store_path)
    batch_df = reprocess.reprocess_polls(
        tables["raw_polls"], tables["parks"], tables["rides"]
    )
    return reprocess.replace_months(batch_df, store_path).detail("months")


def consolidate_years(
    spark: SparkSession, folder: str, years: Sequence[int] = HISTORY_YEARS
) -> DataFrame:
    """Consolidate the monthly curated files into yearly datasets and return their rows."""
    store_path = scratch_path(spark, "yearly")
    consolidate.consolidate_years(
        consolidate.filter_monthly_files(TableReader(spark, folder)["curated_waits"]),
        store_path,
        years,
    )
    return read_yearly(spark, store_path)


def validate_curated_rows(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return the parsed ride ID, local time and validation errors for each curated row."""
    curated_df = TableReader(spark, folder)["curated_waits"]
    validated_df, _ = validate.validate_curated_rows(
        curated_df, scratch_path(spark, "quarantine"), strict
    )
    return validated_df.select(*ROW_LINEAGE.names, "ride_id", "local_time", "problems")

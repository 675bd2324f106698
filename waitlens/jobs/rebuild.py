"""End-to-end pipeline from the sources to the fact table: unify, consolidate, load and reconcile."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from waitlens import folders
from waitlens.jobs.consolidate import consolidate_years
from waitlens.jobs.load import load_incremental
from waitlens.jobs.unify import Sources, unify_sources
from waitlens.operators.adapters import curated_to_observations
from waitlens.operators.dedupe import READING_KEY, get_loaded_keys, with_reading_key
from waitlens.operators.filters import filter_positive_wait
from waitlens.operators.local_time import localize_observations
from waitlens.reports import Report, report
from waitlens.scratch import materialize
from waitlens.sources.curated import read_monthly, read_yearly
from waitlens.sources.facts import FactTable
from waitlens.sources.tables import Dimensions

_PARK_YEAR = ["park_id", "year"]


@dataclass(frozen=True)
class UnifiedKeys:
    """Keys (park, ride, timestamp, `year`) of all `unified` rows and of those already `stored` in the fact table."""

    unified: DataFrame
    stored: DataFrame


def rebuild_history(
    sources: Sources,
    dimensions: Dimensions,
    output: str,
    table: FactTable,
    years: Sequence[int],
    run: str,
) -> Report:
    """Write `output/monthly`, consolidate it into `output/yearly`, and append the rows missing from `table`.

    Completed stages are checkpointed under the name `run`, so rerunning with that name resumes an interrupted job.
    The report's `reconciliation` accounts for every unified row per park and year; a count mismatch raises an error.
    """
    spark = table.spark
    monthly_path = f"{output}/monthly"
    yearly_path = f"{output}/yearly"
    load_name = f"rebuild-{run}"
    existing_files = _list_yearly_files(spark, yearly_path, years)

    @cache
    def get_unified_keys() -> UnifiedKeys:
        unified_df = read_monthly(spark, monthly_path).filter(
            col("year").isin(list(years))
        )
        return look_up(unified_df, table, load_name, dimensions)

    def run_load() -> Report:
        # The key lookup uses the monthly rows, so it is only valid for yearly files that this call built from them.
        can_reuse_keys = existing_files.isdisjoint(
            _list_yearly_files(spark, yearly_path, years)
        )
        consolidated_df = read_yearly(spark, yearly_path).filter(
            col("year").isin(list(years))
        )
        return load_incremental(
            consolidated_df,
            dimensions,
            table,
            load_name,
            get_unified_keys().stored if can_reuse_keys else None,
        )

    stages: dict[str, Callable[[], Report]] = {
        "unify": lambda: unify_sources(sources, dimensions, monthly_path),
        "consolidate": lambda: consolidate_years(
            read_monthly(spark, monthly_path), yearly_path, years
        ),
        "load": run_load,
    }
    metrics, details = {}, {}
    for stage_name, run_stage in stages.items():
        marker_path = f"{output}/_runs/{run}/{stage_name}"
        if folders.exists(spark, marker_path):
            metrics[stage_name] = "finished earlier"
            continue
        stage_report = run_stage()
        folders.write_text_file(spark, marker_path, stage_report.summary())
        metrics[stage_name] = stage_report.figures
        details.update(stage_report.details)

    counts_df = materialize(
        reconcile_counts(get_unified_keys(), table, load_name, dimensions),
        "reconciliation",
    )
    if mismatch := counts_df.filter(
        "unified_rows != already_stored + appended"
    ).first():
        raise RuntimeError(
            f"the rebuild doesn't account for its unified rows: {mismatch.asDict()}"
        )
    return report(
        "rebuild_history",
        metrics,
        reconciliation=lambda: _with_mean_wait(counts_df, table, dimensions.parks),
        **details,
    )


def _list_yearly_files(
    spark: SparkSession, store: str, years: Sequence[int]
) -> set[str]:
    """List the files in a yearly store for `years`. Every write generates new file names."""
    return {
        path
        for year in years
        for path in folders.matches(spark, f"{store}/park_id=*/year={year:d}/*")
    }


def _group_by_year(observations: DataFrame, parks: DataFrame) -> GroupedData:
    return localize_observations(observations, parks).groupBy(
        "park_id", F.year("local_date").alias("year")
    )


def look_up(
    unified_df: DataFrame, table: FactTable, load_name: str, dimensions: Dimensions
) -> UnifiedKeys:
    """Find the monthly rows whose key is already in `table`, excluding the load `load_name` if it exists."""
    readings_df = curated_to_observations(
        unified_df, dimensions.parks, dimensions.rides, "year"
    )
    keys_df = materialize(
        readings_df.select("park_id", "ride_id", "timestamp_utc", "year"),
        "unified-keys",
    )
    existing_keys_df = get_loaded_keys(table.read_near(keys_df, without=load_name))
    stored_df = with_reading_key(keys_df).join(
        existing_keys_df.hint("merge"), READING_KEY, "left_semi"
    )
    return UnifiedKeys(
        keys_df, materialize(stored_df.select(*keys_df.columns), "stored-keys")
    )


def reconcile_counts(
    keys: UnifiedKeys, table: FactTable, load_name: str, dimensions: Dimensions
) -> DataFrame:
    """Return three independently computed row counts per park and year.

    `unified_rows` counts the rows in the monthly store, `already_stored` those whose key is in the table outside
    the load `load_name`, and `appended` the rows written by that load.
    """
    flagged_df = keys.unified.withColumn("stored", lit(False)).union(
        keys.stored.withColumn("stored", lit(True))
    )
    key_counts_df = flagged_df.groupBy(*_PARK_YEAR).agg(
        expr("count_if(NOT stored) AS unified_rows"),
        count_if("stored").alias("already_stored"),
    )
    appended_df = _group_by_year(table.read_loads(load_name), dimensions.parks).agg(
        count("*").alias("appended")
    )
    return key_counts_df.join(appended_df, _PARK_YEAR, "left").fillna({"appended": 0})


def _with_mean_wait(
    counts_df: DataFrame, table: FactTable, parks: DataFrame
) -> DataFrame:
    """Add the mean positive wait time per park and local year, computed from the fact table."""
    means_df = _group_by_year(filter_positive_wait(table.read()), parks).agg(
        avg("wait_time").alias("mean_wait")
    )
    return counts_df.join(means_df, _PARK_YEAR, "left")

"""Materialize and publish the dashboard's views for serving.

A refresh writes all views to a staging directory, then atomically publishes them as the latest release:

    <output>/release=<number>/<dataset>/park_id=<park>/part-*.parquet

Readers always use the latest release, so they never see views from different refreshes, and an interrupted
refresh has no effect. Earlier releases are retained for in-flight readers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from waitlens import folders
from waitlens.analytics.crowds import daily_average
from waitlens.analytics.heatmaps import intraday_curve
from waitlens.analytics.live import current_rides, status_board
from waitlens.analytics.pickers import list_parks
from waitlens.analytics.profiles import peak_hours
from waitlens.analytics.rollups import (
    daily_waits_from_rollup,
    day_heatmap_from_rollup,
    hourly_profile_from,
    quarter_hour_sums,
)
from waitlens.operators.local_time import localize_observations
from waitlens.reports import Report, report
from waitlens.scratch import materialize
from waitlens.sources.tables import Dimensions

DATASETS = (
    "day_heatmap",
    "intraday_curve",
    "peak_hours",
    "daily_average",
    "list_parks",
    "live_status_board",
)


def build_dashboard_views(
    observations: DataFrame,
    snapshots: DataFrame,
    dimensions: Dimensions,
    rollup: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the views in `DATASETS`. Three use the quarter-hour `rollup`, which must be current or is computed if omitted."""
    readings = localize_observations(observations, dimensions.parks)
    aliases = dimensions.aliases
    rollup_df = (
        materialize(quarter_hour_sums(readings), "quarter-hours")
        if rollup is None
        else rollup
    )
    return {
        "day_heatmap": day_heatmap_from_rollup(rollup_df, aliases),
        "intraday_curve": intraday_curve(readings),
        "peak_hours": peak_hours(hourly_profile_from(rollup_df, aliases)),
        "daily_average": daily_average(daily_waits_from_rollup(rollup_df)),
        "list_parks": list_parks(observations, dimensions.parks),
        "live_status_board": status_board(current_rides(snapshots, dimensions.rides)),
    }


def _latest_release(spark: SparkSession, output: str) -> int:
    """Return the latest release number, or 0 if there is none."""
    releases = folders.matches(spark, f"{output}/release=*")
    return int(releases[-1].rpartition("=")[2]) if releases else 0


def _release_path(output: str, release: int) -> str:
    return f"{output}/release={release:08d}"


def _store(view: DataFrame, path: str) -> None:
    view.hint("rebalance", "park_id").write.partitionBy("park_id").parquet(path)
    folders.write_text_file(view.sparkSession, f"{path}/_schema", view.schema.toDDL())


def publish_dashboard(
    observations: DataFrame,
    snapshots: DataFrame,
    dimensions: Dimensions,
    output: str,
    rollup: DataFrame | None = None,
) -> Report:
    """Compute the views from `build_dashboard_views` and publish them atomically as a new release."""
    spark = observations.sparkSession
    views = build_dashboard_views(observations, snapshots, dimensions, rollup)
    release = _latest_release(spark, output) + 1
    with folders.Draft(spark, _release_path(output, release)) as staging:
        # Write concurrently so the small views can use cores that the large ones leave idle.
        with ThreadPoolExecutor(len(views)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(_store),
                    view,
                    f"{staging.path}/{name}",
                )
                for name, view in views.items()
            ]
        for future in futures:
            future.result()
        staging.publish()
    return report(
        "publish_dashboard",
        {"release": release},
        manifest=lambda: manifest(spark, output),
    )


def read_dataset(
    spark: SparkSession, output: str, name: str, park_id: int | None = None
) -> DataFrame:
    """Read a published view. If `park_id` is given, only that park's partition is read."""
    release = _latest_release(spark, output)
    if name not in DATASETS or not release:
        raise FileNotFoundError(f"no dataset {name!r} is published in {output}")
    path = f"{_release_path(output, release)}/{name}"
    view = spark.read.schema(folders.read_text_file(spark, f"{path}/_schema")).parquet(
        path
    )
    reordered_df = view.selectExpr("park_id", "* EXCEPT (park_id)")
    return (
        reordered_df
        if park_id is None
        else reordered_df.filter(col("park_id") == park_id)
    )


def manifest(spark: SparkSession, output: str) -> DataFrame:
    """Return the `row_count` per published `dataset` and park, computed from the stored files."""
    dataset_dfs = [
        read_dataset(spark, output, name).selectExpr(f"'{name}' AS dataset", "park_id")
        for name in DATASETS
    ]
    combined_df = reduce(lambda left, right: left.unionByName(right), dataset_dfs)
    return combined_df.groupBy("dataset", "park_id").agg(count("*").alias("row_count"))

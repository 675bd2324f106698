"""Spark session configuration for these jobs. It affects performance only: any session gives the same results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Readings compress to about three bytes each, so Spark's default minimum partition sizes of a few megabytes
# would put a million rows in one task. Inputs large enough to saturate the cluster are unaffected.
_TUNING_CONFIG = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default Parquet timestamp type (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Backfills and streams run the same plans for every batch; this lets them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying tuning defaults to unset keys. Omit `master` under `spark-submit`.

    Nothing else in the library modifies the session configuration.
    """
    builder = SparkSession.builder.appName("waitlens").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark

"""Shared scratch storage for intermediate results, accessible to all executors and resilient to executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from waitlens.folders import TemporaryFolder

# A rebalance can't split one task's output for a single key, so each partition value is salted into this many buckets.
_SPLIT_BUCKET_COUNT = 32

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_dir := _scoped_folder.get():
        return scoped_dir
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _application_folders:
        _application_folders[scratch_root] = TemporaryFolder(spark, scratch_root)
    return _application_folders[scratch_root]


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir` that lasts until the application or `scratch_scope` ends.

    Only a single-machine session may leave that setting out; it then uses the temporary folder.
    """
    return f"{_get_current_folder(spark).path}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so that they don't accumulate in a long-running stream."""
    scoped_dir = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scoped_folder.set(scoped_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        scoped_dir.remove()


def _rebalance_partitions(df: DataFrame, split_by: str) -> DataFrame:
    """Rebalance `df` on `split_by` and a salt into partitions of Spark's advisory size.

    A partitioned write sorts each task's rows first, and a Parquet scan task can hold many millions of rows.
    """
    salt = pmod(xxhash64("*"), lit(_SPLIT_BUCKET_COUNT))
    return (
        df.withColumn("split_piece", salt)
        .hint("rebalance", split_by, "split_piece")
        .drop("split_piece")
    )


def materialize(
    df: DataFrame,
    label: str,
    split_by: str | None = None,
    layout: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `df` to the shared scratch directory and read it back.

    This computes it once, truncates its lineage, and gives the planner its actual size: a later join broadcasts
    it only if it is small, and otherwise shuffles it with skew handling. `split_by` must name the last column;
    the output is partitioned by it, so filters on that column benefit from partition pruning. `layout` holds
    options for the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    output_df = df if split_by is None else _rebalance_partitions(df, split_by)
    output_df.write.options(**(layout or {})).parquet(path, partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(path)

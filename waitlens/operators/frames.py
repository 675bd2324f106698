"""General-purpose DataFrame utilities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType

# Target rows per partition: a few tens of megabytes of shuffle data for rows of keys and sums.
PARTITION_ROWS = 1_000_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, ensuring that each expensive expression is evaluated only once per row.

    With `withColumns`, the optimizer inlines an expression into every filter and join key that references it.
    Generators act as an optimization barrier, so the values are emitted by a single-row generator.
    """
    values_struct = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(values_struct)))


def repartition_if_needed(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition `rows` by `keys` if the session has too few shuffle partitions to join or aggregate `size` rows.

    Spark coalesces small partitions but never splits uniformly large ones. In a join, repartition the smaller side: the
    other side matches its partitioning, or isn't shuffled at all if this one is broadcast. `keys` must not be skewed.
    """
    num_partitions = math.ceil(size / PARTITION_ROWS)
    if num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return rows
    return rows.repartition(num_partitions, *keys)

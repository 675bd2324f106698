"""Pairwise correlation of wait times between rides in the same park."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count_distinct, expr, year

from waitlens.functions.waits import round_wait
from waitlens.scratch import materialize

_SUMS = ("shared_hours", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_TILE_COLUMNS = ("park_id", "ride_a", "ride_b", *_SUMS)


def _make_tile_multiplier() -> Callable[[pa.Table], pa.Table]:
    """Return the per-tile UDF. It is nested so that it is pickled by value and executors need only NumPy and Arrow."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        hours, row_idx = np.unique(tile["hour_number"].to_numpy(), return_inverse=True)
        ride_ids, first_idx, col_idx = np.unique(
            tile["ride_id"].to_numpy(), return_index=True, return_inverse=True
        )
        values = np.zeros((len(hours), len(ride_ids)))
        values[row_idx, col_idx] = tile["value"].to_numpy()
        present = (values > 0).astype(float)
        shared_hours = present.T @ present
        sums = values.T @ present
        square_sums = (values**2).T @ present

        # Emit a pair only from the tile that matches both rides' groups exactly, to avoid double counting.
        ride_groups = tile["ride_group"].to_numpy()[first_idx]
        is_off_diagonal = tile["low_group"][0] != tile["high_group"][0]
        pair_mask = (ride_groups[:, None] != ride_groups[None, :]) == is_off_diagonal
        a, b = np.nonzero(np.triu(pair_mask & (shared_hours > 0), k=1))
        totals = [
            matrix[a, b]
            for matrix in (
                shared_hours,
                sums,
                sums.T,
                square_sums,
                square_sums.T,
                values.T @ values,
            )
        ]
        park_ids = np.full(len(a), tile["park_id"][0].as_py())
        return pa.table(
            [
                col.astype(np.int64)
                for col in (park_ids, ride_ids[a], ride_ids[b], *totals)
            ],
            names=_TILE_COLUMNS,
        )

    return multiply_tile


def _replicate_to_tiles(values_df: DataFrame, rides_per_group: int) -> DataFrame:
    """Replicate each row to the tiles that pair its ride's group with every group of the same park and year."""
    group_count = ceil(count_distinct("ride_id") / rides_per_group).alias("groups")
    group_counts_df = materialize(
        values_df.groupBy("park_id", "year").agg(group_count), "ride-groups"
    )
    return (
        values_df.join(group_counts_df, ["park_id", "year"])
        .withColumn("ride_group", expr("pmod(xxhash64(ride_id), groups)"))
        .withColumn("other_group", expr("explode(sequence(0, groups - 1))"))
        .selectExpr(
            "* EXCEPT (groups, other_group)",
            "least(ride_group, other_group) AS low_group",
            "greatest(ride_group, other_group) AS high_group",
        )
    )


def ride_correlation(
    hourly_df: DataFrame, min_shared_hours: int = 10, rides_per_group: int = 128
) -> DataFrame:
    """Compute the Pearson correlation of each pair of rides in a park, over hours when both had a positive wait.

    `hourly_df` is the output of `aggregate_hourly_waits`. The correlation is null if either ride's wait is constant.

    A self-join on hour would produce one row per pair and hour. Instead, the hour-by-ride matrix is partitioned
    into tiles of one year and two ride groups, and matrix multiplication gives each tile's partial sums. This
    bounds task size regardless of park size, and the integer sums keep the result exact.
    """
    values_df = hourly_df.select(
        "park_id",
        "ride_id",
        year("local_date").alias("year"),
        expr("dayofyear(local_date) * 24 + local_hour AS hour_number"),
        round_wait("actual_wait").alias("value"),
    )
    tiled_df = _replicate_to_tiles(
        materialize(values_df, "hourly-values"), rides_per_group
    )
    by_tile = tiled_df.groupBy("park_id", "year", "low_group", "high_group")
    partial_sums_df = by_tile.applyInArrow(
        _make_tile_multiplier(), ", ".join(f"{name} bigint" for name in _TILE_COLUMNS)
    )
    pairs_df = partial_sums_df.groupBy("park_id", "ride_a", "ride_b").agg(
        *[F.sum(name).alias(name) for name in _SUMS]
    )
    covariance = "shared_hours * sum_ab - sum_a * sum_b"
    variance_product = "double(shared_hours * sum_aa - sum_a * sum_a) * (shared_hours * sum_bb - sum_b * sum_b)"
    return pairs_df.filter(F.col("shared_hours") >= min_shared_hours).selectExpr(
        "park_id",
        "ride_a",
        "ride_b",
        "shared_hours",
        f"round(try_divide({covariance}, sqrt({variance_product})), 6) AS correlation",
    )

"""Lag and lead over a time series without sorting the whole series in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    unix_micros,
    when,
)

from waitlens.functions.clock import DAY, floor_to


def with_lag_and_lead(
    df: DataFrame,
    key_cols: Sequence[str],
    timestamp_col: str,
    value_col: str,
    max_gap: int,
) -> DataFrame:
    """Add `previous_gap`, `previous_value`, `next_gap` and `next_value` to each row.

    Gaps are in microseconds. The gap and value are null if the adjacent row is more than `max_gap` away.
    `df` must be unique on `key_cols` and `timestamp_col`.

    Each series is partitioned by UTC day, and rows within `max_gap` of midnight are replicated to the adjacent
    day. This limits a window partition to about one day of one series, however long or dense the series is.
    """
    micros = unix_micros(timestamp_col)
    day_buckets = sequence(
        floor_to(micros - max_gap, DAY), floor_to(micros + max_gap, DAY), lit(DAY)
    )
    window = Window.partitionBy(*key_cols, "chunk").orderBy(timestamp_col)
    lag_lead_cols = {}
    for prefix, offset_fn in (("previous", lag), ("next", lead)):
        gap = F.abs(unix_micros(offset_fn(timestamp_col).over(window)) - micros)
        within_max_gap = gap <= max_gap
        lag_lead_cols[f"{prefix}_gap"] = when(within_max_gap, gap)
        lag_lead_cols[f"{prefix}_value"] = when(
            within_max_gap, offset_fn(value_col).over(window)
        )
    chunked = df.withColumn("chunk", explode(day_buckets)).withColumns(lag_lead_cols)
    return chunked.filter(col("chunk") == floor_to(micros, DAY)).drop("chunk")

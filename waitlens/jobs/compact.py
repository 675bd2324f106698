"""Rewrite the fact table to remove duplicates left by loaders that don't deduplicate."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    rand,
    struct,
    trunc,
)

from waitlens.functions.clock import utc_date
from waitlens.operators.dedupe import READING_KEY, with_reading_key
from waitlens.reports import Report, ObservedMetrics, report
from waitlens.schemas import BOOLEAN, TIMESTAMP, LONG, OBSERVATIONS, schema
from waitlens.scratch import materialize
from waitlens.sources.facts import FactTable
from waitlens.sources.loads import AppendOnlyTable

DUPLICATES = schema(
    park_id=LONG, ride_id=LONG, second_utc=TIMESTAMP, copies=LONG, conflict=BOOLEAN
)

_HAS_KEY = "park_id IS NOT NULL AND ride_id IS NOT NULL AND timestamp_utc IS NOT NULL"
_LOAD = "compaction"
# Rows for the same ride and month repeat the same names, so they compress well when shuffled together.
_RIDE_MONTH = ["park_id", "ride_id", "month"]
# Target number of rows that one task sorts when deduplicating or writing (about 170 MB).
PARTITION_ROWS = 750_000
# Rows sampled per partition, and the sample count at which a ride-month is skewed (about half a partition).
_DRAWN_ROWS, _CROWDED_DRAWS = 200, 100


@dataclass(frozen=True)
class CompactionResult:
    """Output tables of a compaction: the deduplicated fact table, rows with incomplete keys, and duplicate keys."""

    survivors: FactTable
    incomplete: AppendOnlyTable
    duplicates: AppendOnlyTable

    @classmethod
    def at(cls, spark: SparkSession, output: str) -> CompactionResult:
        """Return the three tables under the `output` directory."""
        return cls(
            FactTable(spark, f"{output}/observations"),
            AppendOnlyTable(spark, f"{output}/incomplete", OBSERVATIONS),
            AppendOnlyTable(spark, f"{output}/duplicates", DUPLICATES),
        )


def _with_keys(readings: DataFrame) -> DataFrame:
    """Drop readings with an incomplete key, then add the reading key and the UTC `month`."""
    return with_reading_key(readings.filter(_HAS_KEY)).withColumn(
        "month", trunc(utc_date("timestamp_utc"), "month")
    )


def _deduplicate_readings(keyed_df: DataFrame) -> DataFrame:
    """Return one row per reading key, with its number of `copies` and whether their wait times `conflict`."""
    other_columns = [
        name for name in OBSERVATIONS.names if name not in (*READING_KEY, "wait_time")
    ]
    aggregated_df = keyed_df.groupBy(*READING_KEY, "month").agg(
        F.min(
            struct(
                isnull("wait_time").alias("wait_unknown"), "wait_time", *other_columns
            )
        ).alias("survivor"),
        count("*").alias("copies"),
        expr("NOT min(wait_time) <=> max(wait_time) AS conflict"),
    )
    return aggregated_df.select(*DUPLICATES.names, "survivor.*").drop("wait_unknown")


def _deduplicate_partitioned(
    keyed_df: DataFrame, partitions: int, sample_df: DataFrame
) -> DataFrame:
    """Run `_deduplicate_readings` across `partitions` partitions. `sample_df` is used only to detect skew.

    Selecting an entire row requires a sort, and a scan task can have many millions of rows, so rows are first
    repartitioned to a known size. Only the few skewed ride-months are partially aggregated before their shuffle.
    """
    sample_counts_df = sample_df.groupBy(*_RIDE_MONTH).count()
    skewed_keys_df = broadcast(sample_counts_df.filter(col("count") >= _CROWDED_DRAWS))
    if skewed_keys_df.isEmpty():
        return _deduplicate_readings(keyed_df.repartition(partitions, *_RIDE_MONTH))
    non_skewed_df = keyed_df.join(skewed_keys_df, _RIDE_MONTH, "left_anti").repartition(
        partitions, *_RIDE_MONTH
    )
    return _deduplicate_readings(non_skewed_df).union(
        _deduplicate_readings(keyed_df.join(skewed_keys_df, _RIDE_MONTH, "left_semi"))
    )


def compact_observations(source: FactTable, output: CompactionResult) -> Report:
    """Deduplicate by park, ride and UTC second, keeping the entire row with the shortest non-null wait.

    `source` is never modified, so an interruption loses no data and a rerun writes only the missing output. Its
    ledgers are copied, so backfills and streams that switch to the new table don't reprocess any input.
    The report's `readings` are the deduplicated rows with their `copies` and `conflict` columns.
    """
    input_metrics = ObservedMetrics(source.read(), rows_read=count("*"))
    sample_and_incomplete_df = materialize(
        input_metrics.rows.filter(
            ~expr(_HAS_KEY) | (rand(0) < _DRAWN_ROWS / PARTITION_ROWS)
        ),
        "picked",
    )
    rows_read = input_metrics.result()["rows_read"]
    partitions = max(
        math.ceil(rows_read / PARTITION_ROWS),
        source.spark.sparkContext.defaultParallelism,
    )
    deduplicated_df = materialize(
        _deduplicate_partitioned(
            _with_keys(source.read()), partitions, _with_keys(sample_and_incomplete_df)
        ),
        "compacted",
    )
    output.duplicates.append(deduplicated_df.filter("copies > 1"), _LOAD)
    output.incomplete.append(
        sample_and_incomplete_df.filter(f"NOT ({_HAS_KEY})"), _LOAD
    )
    output.survivors.append(deduplicated_df, _LOAD, source.ledgers(), ranges=partitions)

    rows_removed, conflict_count = (
        output.duplicates.read()
        .selectExpr("ifnull(sum(copies - 1), 0)", "count_if(conflict)")
        .first()
    )
    row_counts = {
        "rows_kept": sum(load.rows for load in output.survivors.contents().loads),
        "rows_removed": rows_removed,
        "rows_incomplete": output.incomplete.read().count(),
    }
    if sum(row_counts.values()) != rows_read:
        raise RuntimeError(
            f"the output doesn't account for this input; has the table grown since? {row_counts}"
        )
    return report(
        "compact_observations",
        {**row_counts, "conflicting_keys": conflict_count},
        readings=lambda: deduplicated_df,
    )

"""Tests that upsert table parallelism scales with row count, even when the session has few shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import rows, settings_of, track_task_shuffle_rows
from waitlens.operators import frames
from waitlens.operators.footprint import BatchFootprint
from waitlens.streaming.views import BUCKET_KEY, bucket_table

NUM_CELLS = 6_000
PARTITION_ROWS = 1_000


def _make_rollup(spark: SparkSession, step: int = 1) -> DataFrame:
    """Put one reading in every `step`th cell. Each park and quarter hour has four cells, one with a null name."""
    return spark.range(0, NUM_CELLS, step).selectExpr(
        "id div 4 % 50 AS park_id",
        "string(nullif(id % 4, 0)) AS name",
        "timestamp_seconds(1600000200 + id div 200 * 31 * 86400) AS window_start",
        "1L AS readings",
        "1L AS wait_count",
        "id AS wait_sum",
    )


def _expected_totals(*steps: int) -> list[tuple]:
    counts = [sum(cell % step == 0 for step in steps) for cell in range(NUM_CELLS)]
    return sorted((count, count * cell) for cell, count in enumerate(counts))


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    """A bucket table with every group replaced once, using two shuffle partitions and no automatic broadcast joins."""
    monkeypatch.setattr(frames, "PARTITION_ROWS", PARTITION_ROWS)
    monkeypatch.setattr("waitlens.sources.loads.BULK_ROWS", PARTITION_ROWS)
    spark_conf = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12k",
    }
    upsert_table = bucket_table(spark, str(tmp_path))
    upsert_table.accumulate(_make_rollup(spark), "all", BUCKET_KEY.names)
    upsert_table.accumulate(_make_rollup(spark, 4), "nameless", BUCKET_KEY.names)
    with settings_of(spark, spark_conf):
        yield upsert_table


def test_accumulate_and_read_scale_task_count_with_affected_rows(spark, table):
    with track_task_shuffle_rows(spark) as rows_per_task:
        table.accumulate(_make_rollup(spark, 5), "late", BUCKET_KEY.names)
        actual = rows(table.read(), "readings", "wait_sum")
    assert actual == _expected_totals(1, 4, 5)
    assert max(rows_per_task) < 2 * PARTITION_ROWS


def test_footprint_over_broadcast_limit_is_joined_across_many_tasks(spark, table):
    footprint = BatchFootprint.of(
        _make_rollup(spark), "window_start", broadcast_limit=0
    )
    with track_task_shuffle_rows(spark) as rows_per_task:
        actual = rows(table.read(footprint), "readings", "wait_sum")
    assert actual == _expected_totals(1, 4)
    assert max(rows_per_task) < 2 * PARTITION_ROWS

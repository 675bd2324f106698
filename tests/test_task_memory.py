"""Check that no job buffers a task's entire input, since highly compressible data can put millions of rows in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from tests.helpers import (
    create_df,
    observations,
    make_poll,
    make_reading,
    rows,
    settings_of,
    track_task_memory,
)
from waitlens import schemas
from waitlens.jobs import compact, curate
from waitlens.jobs.merge import merge_loads
from waitlens.scratch import materialize
from waitlens.sources.facts import FactTable
from waitlens.streaming import watermarked

NUM_ROWS = 150_000
# Buffering all NUM_ROWS rows in one task takes over 20 MB.
MEMORY_LIMIT_MB = 14


@pytest.fixture(autouse=True)
def small_tasks(spark):
    spark_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings_of(spark, spark_conf):
        yield


def _replicate_row(row_df: DataFrame, **column_exprs: str) -> DataFrame:
    """Return `NUM_ROWS` copies of a one-row DataFrame in one partition, evaluating `column_exprs` on the row index `n`."""
    index_df = row_df.sparkSession.range(0, NUM_ROWS, 1, 1).toDF("n")
    replicated_df = index_df.crossJoin(broadcast(row_df))
    return replicated_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("n")


def test_get_poll_outcomes_does_not_buffer_duplicate_polls(spark, tmp_path):
    sink = watermarked.Target.for_polls(spark, str(tmp_path))
    outcome_expr = "CASE n WHEN 0 THEN 'late' WHEN 1 THEN 'late' WHEN 2 THEN 'incomplete' ELSE 'repeated' END"
    polls_df = _replicate_row(
        create_df(schemas.RAW_POLLS, make_poll(1, "2026-04-10", 5)),
        line_no="n",
        minute_utc="collected_at",
        fate=outcome_expr,
    )
    sink.set_aside(polls_df, "polls")
    sink.table.append(
        polls_df.filter("line_no = 0").withColumn("backfilled", lit(True)), "backfill"
    )
    with track_task_memory(spark) as peaks_mb:
        outcome_counts = rows(
            watermarked.get_poll_outcomes(sink).groupBy("fate", "backfilled").count()
        )
    assert outcome_counts == [
        ("incomplete", False, 1),
        ("late", False, 1),
        ("late", True, 1),
        ("repeated", False, NUM_ROWS - 3),
    ]
    assert max(peaks_mb) < MEMORY_LIMIT_MB


def test_curation_does_not_buffer_input_rows(spark, tmp_path, world):
    source_df = _replicate_row(
        observations(make_reading("2026-04-10 15:00", 5)),
        park_id="100 + n % 50",
        wait_time="n % 10 - 1",
    )
    with track_task_memory(spark) as peaks_mb:
        metrics = curate.curate_all_parks(
            source_df, world, curate.CurationResult.at(spark, str(tmp_path))
        ).figures
    assert metrics == {
        "rows_read": NUM_ROWS,
        "rows_kept": NUM_ROWS * 9 // 10,
        "rejected": {"bad_wait": NUM_ROWS // 10},
    }
    assert max(peaks_mb) < MEMORY_LIMIT_MB


def test_compaction_bounds_rows_sorted_per_task(spark, tmp_path):
    _replicate_row(
        observations(make_reading("2026-04-10", 5)), park_id="n % 50", ride_id="n"
    ).write.parquet(f"{tmp_path}/history")
    table = FactTable(spark, f"{tmp_path}/facts").start_from(f"{tmp_path}/history")
    with track_task_memory(spark) as peaks_mb:
        metrics = compact.compact_observations(
            table, compact.CompactionResult.at(spark, f"{tmp_path}/out")
        ).figures
    assert metrics == {
        "rows_kept": NUM_ROWS,
        "rows_removed": 0,
        "rows_incomplete": 0,
        "conflicting_keys": 0,
    }
    assert max(peaks_mb) < MEMORY_LIMIT_MB


def test_compaction_does_not_buffer_duplicates_of_skewed_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compact, "PARTITION_ROWS", 30_000)
    source_df = _replicate_row(
        observations(make_reading("2026-04-10", 5)),
        ride_id="nullif(least(n, 2), 0)",
        wait_time="n",
    )
    source_df.write.option("maxRecordsPerFile", NUM_ROWS // 8).parquet(
        f"{tmp_path}/history"
    )
    table = FactTable(spark, f"{tmp_path}/facts").start_from(f"{tmp_path}/history")
    with track_task_memory(spark) as peaks_mb:
        result = compact.compact_observations(
            table, compact.CompactionResult.at(spark, f"{tmp_path}/out")
        )
    readings = rows(
        result.detail("readings"), "ride_id", "wait_time", "copies", "conflict"
    )
    assert readings == [(1, 1, 1, False), (2, 2, NUM_ROWS - 2, True)]
    assert result.figures["rows_incomplete"] == 1
    assert max(peaks_mb) < MEMORY_LIMIT_MB


def test_compaction_splits_large_park_month_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compact, "PARTITION_ROWS", NUM_ROWS // 10)
    timestamp_expr = "timestamp_seconds(unix_seconds(timestamp_utc) + n div 500)"
    source_df = _replicate_row(
        observations(make_reading("2026-04-10", 5)),
        ride_id="n % 500",
        timestamp_utc=timestamp_expr,
    )
    source_df.write.parquet(f"{tmp_path}/history")
    table = FactTable(spark, f"{tmp_path}/facts").start_from(f"{tmp_path}/history")
    output = compact.CompactionResult.at(spark, f"{tmp_path}/out")
    with track_task_memory(spark) as peaks_mb:
        assert (
            compact.compact_observations(table, output).figures["rows_kept"] == NUM_ROWS
        )
    assert rows(output.survivors.read()) == rows(source_df)
    assert max(peaks_mb) < MEMORY_LIMIT_MB


@pytest.mark.parametrize("copies", [0, 2])
def test_compaction_keeps_no_rows_when_all_keys_are_incomplete(spark, tmp_path, copies):
    null_key_rows = [
        make_reading(None, 5),
        make_reading("2026-04-10", 5, park=None),
        make_reading("2026-04-10", None, ride=None),
    ] * copies
    table = FactTable(spark, f"{tmp_path}/facts")
    output = compact.CompactionResult.at(spark, f"{tmp_path}/out")
    table.append(observations(*null_key_rows), "all")
    metrics = compact.compact_observations(table, output).figures
    assert metrics == {
        "rows_kept": 0,
        "rows_removed": 0,
        "rows_incomplete": len(null_key_rows),
        "conflicting_keys": 0,
    }
    assert rows(output.incomplete.read()) == rows(observations(*null_key_rows))
    assert rows(output.survivors.read()) == []


def test_materialize_splits_partitioned_write_across_tasks(spark):
    source_df = _replicate_row(
        observations(make_reading("2026-04-10", 5)),
        ride_id="n",
        delivery="if(n < 10, NULL, 'april')",
    )
    with track_task_memory(spark) as peaks_mb:
        partitioned_df = materialize(source_df, "deliveries", split_by="delivery")
    assert partitioned_df.columns == source_df.columns
    assert rows(partitioned_df.groupBy("delivery").count()) == [
        (None, 10),
        ("april", NUM_ROWS - 10),
    ]
    assert max(peaks_mb) < MEMORY_LIMIT_MB


def test_merge_loads_splits_large_month_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("waitlens.sources.loads.BULK_ROWS", NUM_ROWS - 1)
    table = FactTable(spark, f"{tmp_path}/facts")
    table.append(
        _replicate_row(observations(make_reading("2026-04-10", 5)), park_id="n % 50"),
        "april",
    )
    with track_task_memory(spark) as peaks_mb:
        assert merge_loads(table, f"{tmp_path}/merged").figures["rows"] == NUM_ROWS
    assert max(peaks_mb) < MEMORY_LIMIT_MB

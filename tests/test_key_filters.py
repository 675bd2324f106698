"""Tests for persisted Bloom filters on fact table keys and the loads that use them."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.helpers import observations, make_reading, rows, values
from waitlens.operators.key_filters import (
    KEY_COLUMNS,
    build_key_filters,
    possibly_stored,
)
from waitlens.sources.facts import FactTable


def _make_readings(spark, start: int, end: int):
    """Generate readings for 50 rides over three days, skewed toward one park."""
    timestamp_expr = (
        "timestamp_seconds(1775779200 + id * 7919 % 259200) AS timestamp_utc"
    )
    return spark.range(start, end).selectExpr(
        "greatest(id % 7, 4) AS park_id", "id % 50 AS ride_id", timestamp_expr
    )


def test_filters_have_no_false_negatives_and_few_false_positives(spark):
    filters_df = build_key_filters(_make_readings(spark, 0, 40_000))
    assert (
        possibly_stored(_make_readings(spark, 0, 40_000), filters_df).count() == 40_000
    )
    assert (
        possibly_stored(_make_readings(spark, 40_000, 140_000), filters_df).count()
        < 100
    )


def test_filters_of_different_sizes_are_probed_together(spark):
    filters_df = build_key_filters(_make_readings(spark, 0, 30)).union(
        build_key_filters(_make_readings(spark, 30, 3000))
    )
    assert rows(possibly_stored(_make_readings(spark, 0, 3000), filters_df)) == rows(
        _make_readings(spark, 0, 3000)
    )


@pytest.mark.parametrize("saturated", [False, True])
def test_append_missing_skips_keys_in_history_and_in_loads_with_or_without_filters(
    spark, tmp_path, saturated
):
    observations(make_reading("2026-04-10 15:00:00.4", 0)).write.parquet(
        f"{tmp_path}/history"
    )
    table = FactTable(spark, f"{tmp_path}/facts").start_from(f"{tmp_path}/history")
    table.append(observations(make_reading("2026-04-11 15:00", 0)), "plain")
    table.keep_key_filters().append(
        observations(make_reading("2026-04-12 15:00", 0), make_reading(None, 0)),
        "filtered",
    )
    duplicate_rows = [
        make_reading(f"2026-04-{day} 15:00:00.9", 1) for day in (10, 11, 12)
    ]
    new_rows = [
        *[make_reading("2026-04-12 15:00:01", 2)] * 2,
        make_reading("2026-04-12 15:00", 3, ride=None),
        make_reading(None, 4),
    ]
    # A saturated filter reports every key as possibly stored, so the exact check determines the result.
    probe_filters = (
        (lambda df, _: df.select(*KEY_COLUMNS).dropna())
        if saturated
        else possibly_stored
    )
    with patch("waitlens.sources.facts.possibly_stored", probe_filters):
        table.append_missing(observations(*duplicate_rows, *new_rows), "offer")
    assert values(table.read_loads("offer"), "wait_time") == [2, 2, 3, 4]


def test_new_keys_load_without_scanning_stored_rows_after_merge(spark, tmp_path):
    table = FactTable(spark, f"{tmp_path}/facts")
    for minute in range(4):
        table.append(
            observations(make_reading(f"2026-04-10 15:0{minute}", minute)),
            f"delivery-{minute}",
        )
    assert table.keep_key_filters().merge_small_loads() == 4
    # Corrupt the test table's data files so the key lookup can only succeed by using the Bloom filters.
    for data_file in tmp_path.glob("facts/**/month=*/*.parquet"):
        data_file.write_bytes(b"not Parquet")
    assert (
        table.append_missing(
            observations(make_reading("2026-04-10 15:02:30", 9)), "next"
        )
        == 1
    )
    assert table.append_missing(observations(), "nothing") == 0

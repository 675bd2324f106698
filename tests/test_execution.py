"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tests.helpers import (
    create_df,
    observations,
    payload,
    make_poll,
    make_poll_csv,
    make_reading,
    track_records_read,
    rows,
    settings_of,
    data_file_mtimes,
    values,
    write_files,
)
from waitlens import schemas
from waitlens.jobs import serve
from waitlens.jobs.backfill import resume_backfill
from waitlens.jobs.reprocess import reprocess_polls
from waitlens.operators.adapters import conform_schema
from waitlens.operators.aliases import alias_contains
from waitlens.operators.dedupe import anti_join_loaded
from waitlens.operators.footprint import BatchFootprint
from waitlens.operators.routing import route_uncurated_files, select_by_file_date
from waitlens.operators.substrings import (
    find_contained_patterns,
    find_pattern_candidates,
)
from waitlens.plans.catalog import PLANS
from waitlens.session import build_session
from waitlens.sources.curated import write_monthly
from waitlens.sources.facts import FactTable
from waitlens.sources.loads import AppendOnlyTable
from waitlens.sources.loose_csv import parse_files, skipped_files
from waitlens.sources.tables import TableReader, stream_parquet
from waitlens.sources.text_files import scan_text_files
from waitlens.streaming.ingest import clean_poll_stream
from waitlens.streaming.runner import Run

HISTORY_ROWS = 3000


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode: str = "simple") -> str:
        with settings_of(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "hourly_profile",
        "day_heatmap",
        "quartile_calendar",
        "ride_availability",
        "cleaning_funnel",
        "source_overlap",
        "route_poll_files",
        "apply_alias_rules",
        "suggest_name_matches",
        "live_status_board",
    ],
)
def test_lookups_use_hash_joins_without_python_udfs(spark, folder, explain, name):
    assert not re.search(
        "Cartesian|NestedLoop|SortMergeJoin|Python", explain(PLANS[name](spark, folder))
    )


def test_hourly_profile_prunes_columns_and_converts_timestamps_once(
    spark, folder, explain
):
    plan = explain(PLANS["hourly_profile"](spark, folder))
    assert "GreaterThan(wait_time,0)" in plan
    assert (
        "struct<park_id:bigint,ride_name:string,wait_time:bigint,timestamp_utc:timestamp>"
        in plan
    )
    assert (
        plan.count("from_utc_timestamp(timestamp_micros(unix_micros(timestamp_utc") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "latest_day_readings",
        "day_heatmap",
        "heatmap_by_ride",
        "heatmap_by_time",
        "intraday_curve",
    ],
)
def test_local_day_filter_is_pushed_down_as_timestamp_range(
    spark, folder, explain, name
):
    plan = explain(PLANS[name](spark, folder, park_id=7, day=date(2026, 4, 10)))
    assert "EqualTo(park_id,7)" in plan
    assert "GreaterThanOrEqual(timestamp_utc," in plan


@pytest.mark.parametrize("name", ["adapt_legacy_export", "adapt_split_export"])
def test_park_filter_is_pushed_down_through_adapter(spark, folder, explain, name):
    plan = explain(PLANS[name](spark, folder).filter("park_id = 7"))
    assert re.search(r"EqualTo\(park_id,7\).*ReadSchema: struct<file_path", plan)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory, world) -> str:
    """Write tables with one 50-row file per day for 60 days. Park 2 has only the first day; park 1 has the rest."""
    folder = tmp_path_factory.mktemp("history")
    polls_df = spark.range(0, HISTORY_ROWS, 1, 1).selectExpr(
        "id",
        "if(id < 50, 2L, 1L) AS park_id",
        "timestamp_seconds(1772377200 + id div 50 * 86400 + id % 50) AS time",
    )
    readings_df = polls_df.selectExpr(
        "park_id", "10L AS ride_id", "5L AS wait_time", "time AS timestamp_utc"
    )
    snapshots_df = polls_df.selectExpr(
        "id AS snapshot_id", "park_id", "time AS collected_at"
    )
    tables = {
        "observations": observations().unionByName(
            readings_df, allowMissingColumns=True
        ),
        "live_snapshots": snapshots_df.withColumn(
            "payload", lit(payload((10, True, 5)))
        ),
        "parks": world.parks,
        "rides": world.rides,
        "ride_aliases": world.aliases,
        "park_calendar": world.calendar,
    }
    for name, df in tables.items():
        df.write.option("maxRecordsPerFile", 50).parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("name", "size", "days_read"),
    [("longest_queues", 2, 2), ("latest_day_readings", 100, 4)],
)
def test_stale_park_does_not_force_full_scan_in_latest_views(
    spark, history, name, size, days_read
):
    view_df = PLANS[name](spark, history)
    with track_records_read(spark) as counts:
        assert len(rows(view_df)) == size
    assert max(counts) == days_read * 50


@pytest.mark.parametrize(
    ("name", "scans"),
    [("compact_observations", 2), ("curate_all_parks", 1), ("publish_dashboard", 3)],
)
def test_full_table_jobs_have_expected_scan_count(spark, history, name, scans):
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext.setJobDescription(name)
    try:
        rows(PLANS[name](spark, history))
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    recent_runs = status_store.executionsList().takeRight(40)
    job_runs = [
        run
        for run in map(recent_runs.apply, range(recent_runs.size()))
        if run.description() == name
    ]
    assert (
        sum(
            "/observations.parquet" in run.physicalPlanDescription() for run in job_runs
        )
        == scans
    )


def test_park_day_charts_skips_other_parks_and_months(spark, tmp_path, history, world):
    park_df = TableReader(spark, history)["observations"].filter("park_id = 1")
    table = FactTable(spark, str(tmp_path)).file_by_park()
    table.append(park_df.union(park_df.withColumn("park_id", lit(3))), "all")
    charts_df = serve.park_day_charts(table, world, 1, date(2026, 4, 10))
    with track_records_read(spark) as counts:
        assert values(charts_df, "chart") == ["curve", "heatmap"]
    assert 0 < max(counts) <= 29 * 50


def test_multi_batch_backfill_reads_archive_content_once(spark, tmp_path, world):
    archive = [
        (
            f"fun_pier_2026-04-0{n % 4 + 1}.csv",
            make_poll_csv((n, "x", 5, "2026-04-01T10:00")),
        )
        for n in range(40)
    ]
    create_df(schemas.TEXT_FILES, *archive).write.parquet(f"{tmp_path}/archive")
    files_df = spark.read.parquet(f"{tmp_path}/archive")
    table = FactTable(spark, f"{tmp_path}/facts")
    with track_records_read(spark) as counts:
        assert (
            len(
                resume_backfill(files_df, world, table, files_per_batch=1).figures[
                    "batches"
                ]
            )
            == 4
        )
    assert (
        counts.count(len(archive)) == 2
    ), "once for the names and once for the content"


def test_footprint_over_broadcast_limit_still_filters_by_park(explain):
    stored_df = observations(
        make_reading("2026-04-10", 1),
        make_reading("2026-04-10", 2, park=2),
        make_reading("2026-04-11", 3),
    )
    footprint = BatchFootprint.of(
        stored_df.filter("wait_time = 1"), "timestamp_utc", broadcast_limit=0
    )
    assert values(footprint.restrict(stored_df, "timestamp_utc"), "wait_time") == [1]
    assert "Broadcast" not in explain(footprint.restrict(stored_df, "timestamp_utc"))


def test_day_scan_prunes_month_partitions(spark, tmp_path, explain):
    table = FactTable(spark, str(tmp_path))
    table.append(observations(make_reading("2026-04-10", 5)), "only")
    assert re.search(
        r"PartitionFilters: \[[^]]*month#[^]]* = 2026-04-01",
        explain(table.scan(1, date(2026, 4, 10))),
    )


@pytest.mark.parametrize("listed", [3, 1000, 1001])
def test_files_are_filtered_before_reading_for_any_park_count(
    spark, tmp_path, world, explain, listed
):
    names = [
        "fun_pier_2026-04-01.csv",
        "fun_pier_2026-05-01.csv",
        "sun_bay_2026-04-01.csv",
        "zoo_2026-04-01.csv",
    ]
    files_df = scan_text_files(
        spark, write_files(tmp_path, dict.fromkeys(names, make_poll_csv()))
    )
    extra_parks_df = create_df(
        schemas.PARKS,
        *[
            (n, f"park{n}", None, "More", "UTC", n, None, None)
            for n in range(4, listed)
        ],
    )
    routed_df = route_uncurated_files(
        files_df, world.parks.union(extra_parks_df), world.rides
    )
    april_df = select_by_file_date(routed_df, date(2026, 4, 1), date(2026, 4, 30))
    plan_after_read, plan_before_read = explain(april_df).split("ArrowEvalPython")
    assert "Filter" in plan_before_read and "Filter" not in plan_after_read
    assert "Python" not in explain(april_df.drop("content"))
    assert rows(april_df, "file_name", "park_id") == [(names[0], 3)]


def test_parsing_a_folder_reads_each_file_once(spark, tmp_path, explain):
    files_df = scan_text_files(spark, write_files(tmp_path, {"a.csv": make_poll_csv()}))
    for result_df in (
        parse_files(files_df, schemas.POLL_LINE),
        skipped_files(files_df),
    ):
        assert explain(result_df).count("ArrowEvalPython") == 1


def test_substring_candidates_are_blocked_on_rarest_ngram(spark):
    names_df = spark.range(2000).selectExpr(
        "concat('THE GRAND RIDE ', upper(md5(string(id))), ' PLUS') AS text"
    )
    patterns_df = spark.range(1000, 4000).selectExpr(
        "concat('GRAND RIDE ', upper(md5(string(id)))) AS pattern"
    )
    assert find_contained_patterns(names_df, patterns_df).count() == 1000
    assert find_pattern_candidates(names_df, patterns_df).count() < 2000 * 3000 / 200


def test_small_load_does_not_shuffle_stored_keys(spark, tmp_path, explain):
    stored_df = observations(
        *[
            make_reading(f"2026-04-10 15:{n // 60:02d}:{n % 60:02d}.5", 5)
            for n in range(600)
        ]
        * 2
    )
    stored_df.union(
        observations(make_reading("2026-04-10 15:00", 5, ride=None))
    ).write.parquet(f"{tmp_path}/stored")
    times = ["15:00:00.9", "15:09:59", "15:10:00", "15:10:00"]
    null_ride_reading = make_reading("2026-04-10 15:00", 1, ride=None)
    incoming_df = observations(
        *[make_reading(f"2026-04-10 {time}", 1) for time in times], null_ride_reading
    )
    prefiltered_df, shuffled_df = (
        anti_join_loaded(incoming_df, spark.read.parquet(f"{tmp_path}/stored"), size)
        for size in (5, None)
    )
    assert "Exchange hash" not in explain(prefiltered_df).split("LeftSemi")[1]
    assert rows(prefiltered_df) == rows(shuffled_df) and prefiltered_df.count() == 3


@pytest.mark.parametrize("listed", [1000, 1001])
def test_substring_aliases_support_streaming_for_any_rule_count(
    spark, tmp_path, listed
):
    rules_df = create_df(
        schemas.RIDE_ALIASES,
        *[(n, "contains", f"<{n}>", f"ride {n}") for n in range(listed)],
    )
    observations(
        make_reading(None, 5, name="a <999>"), make_reading(None, 5, name="b")
    ).write.parquet(f"{tmp_path}/in")
    renamed_df = alias_contains(
        stream_parquet(spark, f"{tmp_path}/in", "observations"), rules_df, "ride_name"
    )
    Run(f"{tmp_path}/checkpoint").start(
        renamed_df.writeStream.format("parquet").option("path", f"{tmp_path}/out")
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "ride_name") == [
        "b",
        "ride 999",
    ]


def test_build_session_preserves_existing_config(spark):
    with settings_of(spark, {"spark.sql.files.openCostInBytes": "8m"}):
        session = build_session(
            settings={
                "spark.sql.session.timeZone": spark.conf.get(
                    "spark.sql.session.timeZone"
                )
            }
        )
        assert session.conf.get("spark.sql.files.openCostInBytes") == "8m"
        assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_jobs_do_not_modify_session_config(spark, history):
    with patch.object(type(spark.conf), "set") as mock_set:
        PLANS["curate_all_parks"](spark.newSession(), history)
    mock_set.assert_not_called()


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, folder, explain):
    plan = explain(PLANS["dedupe_per_minute"](spark, folder))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_anti_join_loaded_splits_skewed_join_key(spark, explain):
    def make_readings(ride_id_expr: str):
        return spark.range(0, 60_000, 1, 6).selectExpr(
            "1L AS park_id",
            f"{ride_id_expr} AS ride_id",
            "timestamp_seconds(id div 60000) AS timestamp_utc",
            "id",
        )

    skew_join_conf = {
        "spark.sql.shuffle.partitions": 30,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings_of(spark, skew_join_conf):
        missing_df = anti_join_loaded(
            make_readings("if(id < 40000, -1, id)"), make_readings("id")
        )
        assert len(missing_df.collect()) == 40_000
        assert "skew=true" in explain(missing_df)


def test_skewed_month_partition_is_written_by_multiple_tasks(spark, tmp_path, world):
    repeated_keys_df = (
        spark.range(0, 60_000, 1, 6).withColumn("park_id", lit(1)).drop("id")
    )
    polls_df = repeated_keys_df.join(
        create_df(schemas.RAW_POLLS, make_poll(1, "2026-04-10 15:00", 5)), "park_id"
    )
    polls_df.to(schemas.RAW_POLLS).write.parquet(f"{tmp_path}/landing")
    with settings_of(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        FactTable(spark, f"{tmp_path}/facts").append(
            conform_schema(polls_df, world.parks, "collected_at"), "hot"
        )
        write_monthly(
            reprocess_polls(polls_df, world.parks, world.rides), f"{tmp_path}/monthly"
        )
        stream_df = stream_parquet(spark, f"{tmp_path}/landing", "raw_polls")
        clean_poll_stream(
            stream_df, world, f"{tmp_path}/streamed", Run(f"{tmp_path}/checkpoint")
        )
    for output in ("facts", "monthly", "streamed"):
        assert (
            sum(
                file.parent.name.startswith("month=")
                for file in data_file_mtimes(tmp_path / output)
            )
            > 1
        )


def test_append_writes_rows_exactly_once_when_tasks_are_retried(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is gone")

    schema = schemas.schema(id=schemas.LONG)
    table = AppendOnlyTable(spark, str(tmp_path), schema)
    assert (
        table.append(
            spark.range(0, 1000, 1, 2).mapInArrow(fail_on_first_attempt, schema),
            "retried",
        )
        == 1000
    )
    assert values(table.read(), "id") == list(range(1000))


@pytest.mark.parametrize(
    "name", ["read_poll_files", "day_heatmap", "heatmap_by_ride", "heatmap_by_time"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, folder, explain, name):
    with settings_of(spark, {"spark.sql.adaptive.enabled": False}):
        code = explain(PLANS[name](spark, folder), "codegen")
    assert (
        0
        < max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code))
        < 8000
    )

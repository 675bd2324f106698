"""Tests for batch job outputs and reports, including recovery after a crash. All input files are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime
from unittest.mock import patch

import pytest

from tests.helpers import (
    Stop,
    create_df,
    observations,
    payload,
    make_poll,
    make_poll_csv,
    make_reading,
    track_records_read,
    rows,
    settings_of,
    crash_at_call,
    data_file_mtimes,
    parse_utc,
    values,
)
from waitlens import folders, schemas
from waitlens.analytics.rollups import quarter_hour_sums
from waitlens.jobs import (
    backfill,
    clean,
    compact,
    consolidate,
    curate,
    load,
    publish,
    rebuild,
    reprocess,
    rollups,
    serve,
    unify,
)
from waitlens.jobs.merge import merge_loads
from waitlens.jobs.recover import recover_with_learned_ids
from waitlens.jobs.validate import InvalidTimesError, validate_curated_rows
from waitlens.operators.local_time import localize_observations
from waitlens.sources.curated import read_monthly, read_yearly
from waitlens.sources.facts import FactTable

APRIL_RANGE = (date(2026, 4, 1), date(2026, 4, 30))


def files(contents: dict[str, str | None]):
    return create_df(schemas.TEXT_FILES, *contents.items())


def edited(*records: tuple):
    """Build hand-edited curated rows for park 1 from (file name, ride ID, wait, date, time) tuples."""
    return create_df(
        schemas.CURATED_WAITS,
        *[
            (f"c/{file}", n, 1, ride, "", True, wait, *date_time)
            for n, (file, ride, wait, *date_time) in enumerate(records)
        ],
    )


@pytest.fixture
def table(spark, tmp_path) -> FactTable:
    return FactTable(spark, f"{tmp_path}/facts")


def test_clean_overwrites_only_month_partitions_with_new_rows(spark, tmp_path, world):
    april_csv = make_poll_csv(
        *[(10, " Pêndulo ", 0, "2026-04-10T22:00:00Z")] * 2,
        (10, "after closing", 5, "2026-04-10T22:00:00.5Z"),
        (10, "outlier", 301, "2026-04-10T15:00:00Z"),
        (10, "closed day", 5, "2026-04-11T15:00:00Z"),
        (99, "show", 5, "2026-04-10T15:00:00Z"),
    )
    initial_files = {
        "a.csv": april_csv,
        "b.csv": make_poll_csv((11, "old", 5, "2026-05-01T15:00:00Z")),
        "c.csv": None,
    }
    report = clean.clean_monthly(files(initial_files), world, str(tmp_path))
    assert [
        report.figures[name]
        for name in ("files_found", "files_unreadable", "rows_written")
    ] == [3, 1, 3]
    assert rows(report.detail("skipped_files")) == [("c.csv", "unreadable")]

    april_mtimes = data_file_mtimes(tmp_path / "park_id=1/year=2026/month=4")
    clean.clean_monthly(
        files({"b.csv": make_poll_csv((11, "new", 9, "2026-05-01T15:00:00Z"))}),
        world,
        str(tmp_path),
    )
    assert (
        clean.clean_monthly(files({"c.csv": None}), world, str(tmp_path)).figures[
            "rows_written"
        ]
        == 0
    )
    assert april_mtimes and april_mtimes.items() <= data_file_mtimes(tmp_path).items()
    assert rows(
        read_monthly(spark, str(tmp_path)), "name", "is_open", "hora_local"
    ) == [
        *[(" Pêndulo ", False, "19:00:00")] * 2,
        ("new", True, "12:00:00"),
    ]


@pytest.fixture
def sources() -> unify.Sources:
    """Polls at 12:00 (an outlier) and 12:01 local time, plus a legacy chart export that also covers 12:02."""
    park_csv = make_poll_csv(
        (10, "pendulo", 990, "2026-04-10T15:00:50Z"),
        (10, "pendulo", 20, "2026-04-10T15:01:50.7Z"),
    )
    other_park_csv = make_poll_csv((10, "pendulo", 77, "2026-04-10T15:30:00Z"))
    chart_rows = [
        ("chart.csv", minute, 1, "PENDULO", datetime(2026, 4, 10, 12, minute), 40)
        for minute in range(3)
    ]
    return unify.Sources(
        files({"sunbay_1.csv": park_csv, "fun_pier_1.csv": other_park_csv}),
        create_df(schemas.LEGACY_EXPORT, *chart_rows),
    )


def test_unify_deduplicates_before_filtering_outliers(spark, tmp_path, world, sources):
    report = unify.unify_sources(sources, world, str(tmp_path))
    assert (
        report.figures["recovered_sources"],
        report.figures["duplicates_removed"],
    ) == (["legacy_export"], 2)
    stored_rows = rows(
        read_monthly(spark, str(tmp_path)), "hora_local", "name", "wait_time"
    )
    assert stored_rows == [("12:01:50", "Pêndulo", 20), ("12:02:00", "Pêndulo", 40)]


def test_rebuild_resumes_after_last_completed_stage(tmp_path, world, sources, table):
    table.append(observations(make_reading("2026-04-10 15:02:00.4", 60)), "earlier")

    def run_rebuild(run_name: str):
        return rebuild.rebuild_history(
            sources, world, f"{tmp_path}/out", table, [2026], run_name
        )

    with crash_at_call(rebuild, "load_incremental"), pytest.raises(Stop):
        run_rebuild("first")
    resumed_report = run_rebuild("first")
    assert resumed_report.figures["consolidate"] == "finished earlier"
    assert rows(resumed_report.detail("reconciliation")) == [(1, 2026, 2, 1, 1, 40.0)]
    assert rows(run_rebuild("second").detail("reconciliation")) == [
        (1, 2026, 2, 2, 0, 40.0)
    ]


def test_rebuild_scans_existing_keys_once(spark, tmp_path, world, sources, table):
    null_key_rows = [
        make_reading("2026-04-10 15:01:50", 5, ride=None),
        make_reading("2026-04-10 15:01:50", 5, park=None),
    ]
    history_df = observations(
        *[make_reading("2026-04-10 15:02:00.4", 60)] * 500,
        *null_key_rows,
        make_reading(None, 5),
    )
    history_df.coalesce(1).write.parquet(f"{tmp_path}/history")
    table.start_from(f"{tmp_path}/history")
    for run_name, expected_counts in (("first", (2, 1, 1)), ("second", (2, 2, 0))):
        with track_records_read(spark) as records_read:
            report = rebuild.rebuild_history(
                sources, world, f"{tmp_path}/out", table, [2026], run_name
            )
        assert rows(
            report.detail("reconciliation"),
            "unified_rows",
            "already_stored",
            "appended",
        ) == [expected_counts]
        assert sum(count >= 500 for count in records_read) == 1


def test_rebuild_deduplicates_yearly_rows_missing_from_monthly_store(
    tmp_path, world, sources, table
):
    prior_year_df = consolidate.filter_monthly_files(
        edited(("2025/04.csv", "10", 5, "2025-04-10", "12:00:00"))
    )
    consolidate.consolidate_years(prior_year_df, f"{tmp_path}/out/yearly", [2025])
    table.append(observations(make_reading("2025-04-10 15:00", 5)), "earlier")
    report = rebuild.rebuild_history(
        sources, world, f"{tmp_path}/out", table, [2025, 2026], "first"
    )
    assert report.figures["load"] == {
        "rows_read": 3,
        "bad_date_or_time": 0,
        "rows_appended": 2,
    }
    assert values(table.read(), "wait_time") == [5, 20, 40]


@pytest.mark.parametrize("step", ["consolidate_years", "load_incremental"])
def test_rebuild_fails_reconciliation_when_a_row_is_dropped(
    tmp_path, world, sources, table, step
):
    original_step = getattr(rebuild, step)
    with (
        patch.object(
            rebuild,
            step,
            lambda df, *args: original_step(df.filter("wait_time != 20"), *args),
        ),
        pytest.raises(
            RuntimeError, match="'unified_rows': 2, 'already_stored': 0, 'appended': 1"
        ),
    ):
        rebuild.rebuild_history(
            sources, world, f"{tmp_path}/out", table, [2026], "lossy"
        )


def test_curated_backfill_filters_by_fixed_hours_and_is_idempotent(world, table):
    daily_csv = make_poll_csv(
        (11, "the sky drop!", 0, "2026-04-20T21:59:59.9Z"),
        (10, "Pêndulo", -5, "2026-04-20T13:00:00Z"),
        (10, "too late", 5, "2026-04-20T22:00:00Z"),
    )
    paths = [
        "x/sun_bay_2026-04-30.csv",
        "sun_bay_2026-05-01.csv",
        "SUN_BAY_2026-04-20.csv",
        "sunbay_2026-04-20.csv",
    ]
    archive_df = files(dict.fromkeys(paths, daily_csv))
    assert (
        backfill.backfill_curated(
            archive_df, world, table, date(2020, 1, 1), date(2020, 1, 2)
        ).figures["batches"]
        == []
    )
    assert not table.loads()
    assert (
        backfill.backfill_curated(archive_df, world, table, *APRIL_RANGE).figures[
            "rows_appended"
        ]
        == 2
    )
    assert (
        backfill.backfill_curated(archive_df, world, table, *APRIL_RANGE).figures[
            "rows_appended"
        ]
        == 0
    )
    assert rows(table.read(), "land", "ride_name", "is_open", "timestamp_utc") == [
        ("Cove", "Pêndulo", True, parse_utc("2026-04-20 13:00")),
        ("Outros", "Sky Drop", False, parse_utc("2026-04-20 21:59:59")),
    ]


def test_backfill_reports_bad_files_and_loads_them_after_repair(world, table):
    poll_csv = make_poll_csv((1, "x", 990, "junk"))
    archive = {
        "fun_pier_2026-04-01.csv": poll_csv,
        "fun_pier_2026-04-02.csv": None,
        "fun_pier_2026-04-31.csv": poll_csv,
    }
    report = backfill.backfill_parks(files(archive), world, table, *APRIL_RANGE)
    assert [
        report.figures[f"files_{state}"] for state in ("loaded", "skipped", "undated")
    ] == [1, 1, 1]
    assert values(report.detail("undated_files"), "file_path") == [
        "fun_pier_2026-04-31.csv"
    ]
    assert values(report.detail("skipped_files"), "file_path") == [
        "fun_pier_2026-04-02.csv"
    ]
    backfill.backfill_parks(
        files(dict.fromkeys(archive, poll_csv)), world, table, *APRIL_RANGE
    )
    assert (
        rows(table.read())
        == [(3, "Fun Pier", "N/A", 1, "x", 990, True, None, "Asia/Kolkata")] * 2
    )


def test_interrupted_backfill_resumes_with_different_batch_size(world, table, caplog):
    in_window = [f"fun_pier_2026-04-0{day}.csv" for day in range(1, 6)] + [
        "fun_pier_north_2026-03-31.csv"
    ]
    out_of_window = ["fun_pier_north_2026-04-01.csv", "fun_pier_2026-03-31.csv"]
    archive_df = files(
        {
            name: make_poll_csv((1, name, 5, "2026-04-01T10:00:00"))
            for name in in_window + out_of_window
        }
    )
    with crash_at_call(folders.Draft, "publish", call=2), pytest.raises(Stop):
        backfill.resume_backfill(archive_df, world, table, files_per_batch=2)
    assert "2026-04-02 to 2026-04-03 failed" in caplog.text
    assert table.read().count() == 2
    batches = backfill.resume_backfill(
        archive_df, world, table, files_per_batch=3
    ).figures["batches"]
    assert [(batch["files_loaded"], batch["rows_appended"]) for batch in batches] == [
        (3, 3),
        (1, 1),
    ]
    assert values(table.read(), "ride_name") == in_window


def test_yearly_datasets_are_sorted_across_part_files(spark, tmp_path):
    march_rows = [
        ("2025/03.csv", "7.0", 5, f"2025/03/{day * 7 % 31 + 1:02d}", "10:00")
        for day in range(31)
    ]
    ignored_rows = [
        (file, "7", 5, "2025-03-01", "10:00")
        for file in ("2025/03_old.csv", "2025/13.csv", "2022/03.csv")
    ]
    monthly_df = consolidate.filter_monthly_files(
        edited(*march_rows, ("2025/01.csv", "", 5, "########", ""), *ignored_rows)
    )
    consolidate.consolidate_years(monthly_df, str(tmp_path), [2024, 2025])
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        report = consolidate.consolidate_years(monthly_df, str(tmp_path), [2024, 2025])
    assert report.figures == {
        "rows_per_year": {2024: 0, 2025: 32},
        "missing_years": [2024],
    }
    assert rows(report.detail("rows_per_park_and_year")) == [(1, None, 32)]
    part_files = sorted(data_file_mtimes(tmp_path))
    dates = [
        row["data_local"]
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert dates == ["", *[f"2025-03-{day:02d}" for day in range(1, 32)]]


def test_incremental_load_is_idempotent(world, table):
    table.append(observations(make_reading("2026-04-10 16:25:00.7", 1)), "earlier")
    curated_df = edited(
        ("2026/04.csv", "10.0", 2, "2026/04/10", "13:25"),
        *[("2026/04.csv", "?", 3, "2026-04-10", "13:25:00")] * 2,
        ("2026/04.csv", "10", 4, "2026-04-10", "24:00"),
    )
    with crash_at_call(folders.Draft, "publish"), pytest.raises(Stop):
        load.load_incremental(curated_df, world, table)
    assert load.load_incremental(curated_df, world, table).figures == {
        "rows_read": 4,
        "bad_date_or_time": 1,
        "rows_appended": 2,
    }
    assert load.load_incremental(curated_df, world, table).figures["rows_appended"] == 0
    assert len(table.loads()) == 2
    assert rows(table.read(), "ride_id", "land", "wait_time") == [
        (0, "Outros", 3),
        (0, "Outros", 3),
        (10, "Cove", 1),
    ]


def test_incremental_load_is_idempotent_for_min_and_max_dates(world, table):
    curated_df = edited(
        ("a.csv", "10", 5, "0001-01-01", "00:00"),
        ("a.csv", "10", 5, "9999-12-31", "23:59"),
    )
    assert [
        load.load_incremental(curated_df, world, table).figures["rows_appended"]
        for _ in range(2)
    ] == [2, 0]


def test_replace_months_reports_action_per_month(tmp_path, world):
    store_path = str(tmp_path)
    reprocess.import_curated(
        edited(*[("x.csv", "?", None, f"2026-0{month}-05", "") for month in (3, 4, 4)]),
        store_path,
    )
    march_mtimes = data_file_mtimes(tmp_path / "park_id=1/year=2026/month=3")
    backup_df = create_df(
        schemas.RAW_POLLS,
        make_poll(1, "2026-05-01 02:00", 7),
        make_poll(2, "2026-05-01 03:00", 8),
    )
    report = reprocess.replace_months(
        reprocess.reprocess_polls(backup_df, world.parks, world.rides), store_path
    )
    summary = rows(report.detail("months"), "month", "action", "row_count", "wait_sum")
    assert summary == [(3, "kept", 1, 0), (4, "replaced", 1, 7), (5, "added", 1, 8)]
    assert march_mtimes and march_mtimes.items() <= data_file_mtimes(tmp_path).items()


def test_float_formatted_id_is_preserved_from_import_to_fact_table(
    spark, tmp_path, world, table
):
    monthly_path = f"{tmp_path}/monthly"
    yearly_path = f"{tmp_path}/yearly"
    reprocess.import_curated(
        edited(("x.csv", "41443.0", 5, "2026-03-05", "10:00")), monthly_path
    )
    backup_df = create_df(schemas.RAW_POLLS, make_poll(1, "2026-05-01 15:00", 7))
    reprocess.replace_months(
        reprocess.reprocess_polls(backup_df, world.parks, world.rides), monthly_path
    )
    consolidate.consolidate_years(
        read_monthly(spark, monthly_path), yearly_path, [2026]
    )
    load.load_incremental(read_yearly(spark, yearly_path), world, table)
    assert values(table.read(), "ride_id") == [10, 41443]


def test_replace_months_adds_months_to_empty_store(tmp_path, world):
    batch_df = reprocess.reprocess_polls(
        create_df(schemas.RAW_POLLS, make_poll(1, "2026-05-01", 7)),
        world.parks,
        world.rides,
    )
    assert reprocess.replace_months(batch_df, str(tmp_path)).figures == {
        "months_replaced": 0,
        "months_added": 1,
    }


def test_recovery_reports_unmatched_names(world):
    dump_rows = [(1, "Pêndulo", 1), (2, "Péndulo", 2), (3, "Pêndulo", 3)]
    dump_df = create_df(
        schemas.API_DUMP,
        *[
            ("d", line, 1, ride, name, 5, None, None, None)
            for line, name, ride in dump_rows
        ],
    )
    names = ["Pêndulo", "Pendulo", "pendulo", "pendulo", None]
    export_df = create_df(
        schemas.SPLIT_EXPORT,
        *[("e", n, 1, name, None, None, 5) for n, name in enumerate(names)],
    )
    recovered_df, report = recover_with_learned_ids(dump_df, export_df, world.aliases)
    assert rows(recovered_df, "line_no", "id") == [(0, 3), (1, 2)]
    assert report.figures == {"rows_without_id": 3, "unmatched_names": 2}
    assert rows(report.detail("unmatched_names")) == [(1, None, 1), (1, "pendulo", 2)]


def test_validation_quarantines_rows_with_their_raw_values(spark, tmp_path):
    valid_row = ("a.csv", "7", 5, "2026-04-10", "13:25")
    invalid_row = ("a.csv", " 7", 990, "2026-04-10", "13:25")
    _, report = validate_curated_rows(
        edited(valid_row, invalid_row), f"{tmp_path}/first", strict=True
    )
    assert report.figures["rows_quarantined"] == 1
    assert rows(spark.read.parquet(f"{tmp_path}/first"), "id", "problems") == [
        (" 7", ["bad_id", "bad_wait"])
    ]
    with pytest.raises(InvalidTimesError, match="1 bad times"):
        validate_curated_rows(
            edited(valid_row, ("a.csv", "7", 5, "2026-04-10", "13h25")),
            f"{tmp_path}/second",
            strict=True,
        )


def test_interrupted_refresh_leaves_published_dashboard_unchanged(
    spark, tmp_path, world
):
    output_path = str(tmp_path)
    snapshots_df = create_df(
        schemas.LIVE_SNAPSHOTS, (1, 1, parse_utc("2026-04-10"), payload((10, True, 5)))
    )
    initial_df = observations(
        make_reading("2026-04-10 15:00", 10),
        make_reading("2026-04-10 15:00", 20, park=2),
    )
    refresh_args = (
        observations(make_reading("2026-04-10 15:00", 30, park=2)),
        create_df(schemas.LIVE_SNAPSHOTS),
        world,
        output_path,
    )
    publish.publish_dashboard(initial_df, snapshots_df, world, output_path)
    with crash_at_call(publish, "_store", call=3), pytest.raises(Stop):
        publish.publish_dashboard(*refresh_args)
    assert values(
        publish.read_dataset(spark, output_path, "daily_average", park_id=2), "wait"
    ) == [20]
    manifest_df = publish.publish_dashboard(*refresh_args).detail("manifest")
    assert values(
        publish.read_dataset(spark, output_path, "daily_average"), "wait"
    ) == [30]
    assert rows(manifest_df) == [
        ("daily_average", 2, 1),
        ("day_heatmap", 2, 3),
        ("intraday_curve", 2, 1),
        ("list_parks", 2, 1),
        ("peak_hours", 2, 1),
    ]


def test_rollup_refresh_writes_only_affected_park_days_and_is_idempotent(
    spark, tmp_path, world
):
    initial_rows = [
        make_reading(f"2026-04-{day} {hour}:00", 10, name=None)
        for day in (10, 11)
        for hour in (14, 15)
    ]
    late_rows = [
        make_reading("2026-04-10 15:14", -5, name=None),
        make_reading("2026-03-01 15:00", None),
    ]
    rollup_table = rollups.rollup_table(spark, str(tmp_path))
    rollups.refresh_rollups(
        observations(*initial_rows), world.parks, rollup_table, "first"
    )
    reports = [
        rollups.refresh_rollups(
            observations(*late_rows), world.parks, rollup_table, "late"
        )
        for _ in range(2)
    ]
    assert [report.figures["buckets_written"] for report in reports] == [3, 0]
    assert rows(rollup_table.read()) == rows(
        quarter_hour_sums(
            localize_observations(observations(*initial_rows, *late_rows), world.parks)
        )
    )


def test_compaction_reconciles_row_counts_and_preserves_ledger(spark, tmp_path, table):
    duplicates = [
        make_reading(f"2026-04-10 15:00:00.{n}", wait, name=f"copy {n}")
        for n, wait in enumerate((None, 990, 20))
    ]
    source_df = observations(
        *duplicates, make_reading("2026-04-10 15:00:01", 5), make_reading(None, 5)
    )
    table.append(source_df, "all", {"files": create_df("file_path string", ("a.csv",))})
    output = compact.CompactionResult.at(spark, f"{tmp_path}/compacted")
    with crash_at_call(folders.Draft, "publish", call=3), pytest.raises(Stop):
        compact.compact_observations(table, output)
    metrics = compact.compact_observations(table, output).figures
    assert metrics == {
        "rows_kept": 2,
        "rows_removed": 2,
        "rows_incomplete": 1,
        "conflicting_keys": 1,
    }
    assert duplicates[2] in rows(output.survivors.read())
    assert rows(output.survivors.ledgers()["files"]) == [("a.csv",)]
    assert rows(table.read()) == rows(source_df)
    rerun_report = compact.compact_observations(
        output.survivors, compact.CompactionResult.at(spark, f"{tmp_path}/again")
    )
    assert (
        rerun_report.figures["rows_kept"],
        rerun_report.figures["rows_removed"],
    ) == (2, 0)
    table.append(source_df, "later")
    with pytest.raises(RuntimeError, match="doesn't account"):
        compact.compact_observations(table, output)


def test_curation_records_a_reason_for_every_rejected_row(spark, tmp_path, world):
    rejected_by_reason = {
        "bad_wait": make_reading("2026-04-10 15:00", None),
        "incomplete_key": make_reading("2026-04-10 15:00", 5, park=None),
        "no_calendar": make_reading("2026-04-12 15:00", 5),
        "outside_hours": make_reading("2026-04-10 03:00", 5, park=2),
        "park_closed": make_reading("2026-04-11 15:00", 5),
        "unlisted_ride": make_reading("2026-04-10 15:00", 5, ride=99),
    }
    valid_rows = [
        make_reading("2026-04-10 15:00", 0),
        make_reading("2026-04-12 15:00", 5, park=2, ride=99, name="Sky Tower"),
    ]
    output = curate.CurationResult.at(spark, str(tmp_path))
    curate.curate_all_parks(
        observations(*valid_rows, *rejected_by_reason.values()), world, output
    )
    assert {
        row[-1]: row[:-1] for row in rows(output.rejected.read())
    } == rejected_by_reason
    assert rows(output.cleaned.read(), "ride_name", "is_open", "timezone") == [
        ("Pêndulo", False, "America/Sao_Paulo"),
        ("Sky Drop", True, "America/New_York"),
    ]
    with pytest.raises(RuntimeError, match="doesn't account"):
        curate.curate_all_parks(observations(*valid_rows), world, output)


def test_merge_preserves_rows_load_names_and_ledgers_with_constant_file_count(
    spark, tmp_path, table
):
    observations(make_reading("2026-01-01", 0)).write.parquet(f"{tmp_path}/history")
    table.start_from(f"{tmp_path}/history").file_by_park()
    batch_df = observations(
        *[make_reading("2026-04-10", 5)] * 2, make_reading(None, None, park=None)
    )
    file_counts = []
    for generation, num_loads in enumerate((2, 6)):
        for i in range(num_loads):
            table.append(
                batch_df,
                f"batch-{i}",
                {"files": create_df("file_path string", (f"{i}.csv",))},
            )
        rows_before = rows(table.read())
        output_path = tmp_path / f"merged-{generation}"
        with crash_at_call(folders.Draft, "publish", call=2), pytest.raises(Stop):
            merge_loads(table, str(output_path))
        assert not output_path.exists()
        assert (
            merge_loads(table, str(output_path)).figures
            == merge_loads(table, str(output_path)).figures
        )
        assert rows(table.read()) == rows_before
        source_table = table
        table = FactTable(spark, str(output_path))
        assert (
            rows(table.read()) == rows_before and len(rows_before) == 1 + 3 * num_loads
        )
        assert values(table.ledgers()["files"], "file_path") == [
            f"{i}.csv" for i in range(num_loads)
        ]
        file_counts.append(len(list(output_path.rglob("*"))))
    assert file_counts[0] == file_counts[1]
    assert table.append(batch_df, "batch-0") == 0
    source_table.append(batch_df, "too-late")
    with pytest.raises(RuntimeError, match="grown since"):
        merge_loads(source_table, table.path)


def test_merged_rollup_drops_superseded_rows_and_skips_processed_batches(
    spark, tmp_path, world
):
    batch_df = observations(make_reading("2026-04-10 15:00", 10))
    source_table = rollups.rollup_table(spark, f"{tmp_path}/old")
    for batch_name in "abc":
        rollups.refresh_rollups(batch_df, world.parks, source_table, batch_name)
    assert merge_loads(source_table, f"{tmp_path}/new").figures == {
        "loads_merged": 3,
        "rows": 1,
    }
    merged_table = rollups.rollup_table(spark, f"{tmp_path}/new")
    for batch_name in "bd":
        rollups.refresh_rollups(batch_df, world.parks, merged_table, batch_name)
    assert rows(merged_table.read(), "readings", "wait_sum") == [(4, 40)]


def test_serves_charts_for_requested_day_including_25_hour_dst_day(world, table):
    waits = {
        "01 03:59": 9,
        "01 05:30": 10,
        "01 06:30": 15,
        "01 15:10": 0,
        "01 15:40": 5,
        "02 04:59": 7,
        "02 14:00": 3,
    }
    park_readings = [
        make_reading(f"2026-11-{time}", wait, park=2, name="Sky Tower")
        for time, wait in waits.items()
    ]
    table.append(
        observations(
            *park_readings,
            make_reading("2026-11-01 15:10", 99),
            make_reading("2026-12-01", 99),
        ),
        "all",
    )
    day = date(2026, 11, 1)
    columns = ("chart", "name", "time_label", "wait")
    charts_df = serve.park_day_charts(table, world, 2, day, width=30)
    assert rows(charts_df, *columns) == [
        *[
            ("curve", None, *point)
            for point in [("01:30", 12.5), ("10:10", 0), ("10:40", 5), ("23:59", 7)]
        ],
        ("heatmap", "Sky Drop", "10:00", None),
        ("heatmap", "Sky Drop", "10:30", 5),
    ]
    requests_df = create_df(
        "park_id long, local_date date, bucket_minutes int",
        *[(2, day, 30)] * 2,
        (3, day, 60),
    )
    assert rows(serve.park_days(table, world, requests_df)) == rows(charts_df)
    assert (
        rows(serve.park_day_charts(table, world, 2), "local_date", "bucket_minutes")
        == [(date(2026, 11, 2), 60)] * 2
    )
    assert serve.park_day_charts(table, world, 3).isEmpty()
    assert rows(serve.park_profile(table, world, 2), "local_hour", "mean_wait") == [
        (9, 3),
        (10, 5),
    ]
    assert values(serve.park_calendar(table, world, 2), "readings") == [1, 1, 4]

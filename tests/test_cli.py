"""End-to-end CLI tests, from synthetic CSV directories to a fact table."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

import pytest

from tests.helpers import (
    create_df,
    observations,
    make_poll,
    make_poll_csv,
    make_reading,
    rows,
    parse_utc,
    values,
    write_files,
)
from waitlens import cli, schemas
from waitlens.jobs.publish import read_dataset
from waitlens.sources.facts import FactTable

CURATED_HEADER = "id,name,is_open,wait_time,data_local,hora_local"


@pytest.fixture(scope="module")
def tables(tmp_path_factory, world):
    tables_dir = tmp_path_factory.mktemp("tables")
    world.parks.write.parquet(f"{tables_dir}/parks.parquet")
    world.rides.write.parquet(f"{tables_dir}/rides.parquet")
    world.aliases.write.parquet(f"{tables_dir}/ride_aliases.parquet")
    world.calendar.write.parquet(f"{tables_dir}/park_calendar.parquet")
    return tables_dir


@pytest.fixture
def run(spark, tables, tmp_path, capsys):
    """Return a CLI runner that expands `@` to the test's temp directory and parses the printed JSON report, if any."""

    def invoke(command: str, with_tables: bool = True) -> dict | None:
        argv = command.replace("@", f"{tmp_path}/").split()
        cli.main([*argv, "--tables", str(tables)] if with_tables else argv, spark)
        stdout = capsys.readouterr().out.strip()
        return json.loads(stdout) if stdout else None

    return invoke


def test_poll_files_are_cleaned_consolidated_loaded_and_queried_by_day(
    spark, tmp_path, run
):
    poll_csv = make_poll_csv(
        (10, "Pêndulo", 20, "2026-04-10T15:00:00Z"),
        (10, "Pêndulo", 990, "2026-04-10T15:05:00Z"),
    )
    write_files(
        tmp_path,
        {
            "polls/2026-04/sun_bay_2026-04-10.csv": poll_csv,
            "polls/2026-04/broken.csv": b"\xff",
        },
    )
    assert (
        run("clean --polls @polls --store @monthly --report @report")["rows_written"]
        == 1
    )
    assert values(spark.read.json(f"{tmp_path}/report/skipped_files"), "status") == [
        "unreadable"
    ]
    assert (
        run(
            "consolidate --curated @monthly --layout monthly --store @yearly --years 2026"
        )["missing_years"]
        == []
    )
    assert (
        run("load --curated @yearly --layout yearly --table @facts")["rows_appended"]
        == 1
    )
    run("day --table @facts --park-id 1 --date 2026-04-10 --output @day")
    assert rows(
        spark.read.parquet(f"{tmp_path}/day"), "wait_time", "timestamp_utc"
    ) == [(20, parse_utc("2026-04-10 15:00"))]


def test_unify_skips_missing_sources(tmp_path, run):
    write_files(
        tmp_path,
        {
            "exports/sun_bay/april.csv": "ride_name,date,time,wait_time\nPendulo,2026-04-10,12:00:00,5"
        },
    )
    assert (
        run(
            "unify --polls @none --legacy @none --dumps @none --exports @exports --store @out"
        )["rows_written"]
        == 1
    )


def test_edited_curated_files_are_scored_consolidated_and_validated(
    spark, tmp_path, run
):
    march_csv = f"{CURATED_HEADER}\n10.0,P,True,20,2025/03/07,10:00\n10,P,True,25,2025-03-07 00:00:00,\n"
    write_files(
        tmp_path,
        {
            "edited/sun_bay/2025/03.csv": march_csv,
            "edited/sun_bay/2025/04.csv": b"\xff",
        },
    )
    report = run("crowd-calendar --curated @edited --output @scores")
    assert [report[name] for name in ("files_found", "files_skipped", "rows_read")] == [
        2,
        1,
        2,
    ]
    assert values(spark.read.parquet(f"{tmp_path}/scores"), "wait") == [22]
    assert run("consolidate --curated @edited --store @yearly --years 2025")[
        "rows_per_year"
    ] == {"2025": 2}
    assert run("validate --curated @edited --output @quarantine")["bad_time"] == 1


def test_load_reports_per_file_status_and_can_be_merged_and_served(
    spark, tmp_path, run
):
    march_csv = f"{CURATED_HEADER}\n10.0,P,True,20,2025-03-07,10:00\n".encode()
    files = {
        "sun_bay/2025/03.csv": march_csv + b"\xe9",
        "sun_bay/2025/04.csv": "",
        "zoo/2025/03.csv": march_csv,
    }
    write_files(tmp_path / "edited", files)
    report = run("load --curated @edited --table @facts --report @report")
    expected_totals = {
        "found": 3,
        "unreadable": 0,
        "empty": 1,
        "no_id": 0,
        "unknown_park": 1,
        "bad_lines": 1,
        "long_lines": 0,
    }
    assert (report["rows_appended"], report["input_files"]) == (1, expected_totals)
    assert values(spark.read.json(f"{tmp_path}/report/input_files"), "status") == [
        "empty",
        "ok",
        "unknown_park",
    ]
    assert rows(
        spark.read.json(f"{tmp_path}/report/rows_per_file"),
        "rows_read",
        "rows_appended",
    ) == [(1, 1)]
    assert (
        run("read-curated --curated @edited --output @rows")["input_files"]
        == expected_totals
    )
    assert run("merge --table @facts --output @merged", with_tables=False)["rows"] == 1
    run("serve --table @merged --park-id 1 --width 15 --output @charts")
    assert (
        rows(spark.read.parquet(f"{tmp_path}/charts"), "time_label", "wait")
        == [("10:00", 20)] * 2
    )


def test_query_accepts_park_date_width_and_year_options(spark, tables, tmp_path, run):
    times = ("2025-04-10 15:20", "2026-04-10 15:20", "2026-04-11 15:20")
    readings = [make_reading(time, 5, park=park) for time in times for park in (1, 2)]
    observations(*readings).write.parquet(f"{tables}/observations.parquet")
    run(
        "query --name day_heatmap --park-id 1 --date 2026-04-10 --width 15 --output @cells"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/cells"), "park_id", "bucket") == [
        (1, "12:15")
    ]
    run("query --name month_grid --park-id 2 --year 2025 --output @grid")
    assert set(rows(spark.read.parquet(f"{tmp_path}/grid"), "park_id", "year")) == {
        (2, 2025)
    }
    with pytest.raises(SystemExit, match="doesn't take width"):
        run("query --name list_parks --width 15")


def test_standalone_yearly_files_load_with_fixed_utc_offset(spark, tmp_path, run):
    write_files(
        tmp_path,
        {
            "years/2018.csv": f"\ufeff{CURATED_HEADER}\r\n10.0,P,True,20,2018-01-15,13:25\r\n"
        },
    )
    run(
        "load --curated @years --layout park-files --park-id 1 --utc-offset -3 --table @facts"
    )
    facts_df = FactTable(spark, f"{tmp_path}/facts").read()
    assert rows(facts_df, "ride_id", "timestamp_utc") == [
        (10, parse_utc("2018-01-15 16:25"))
    ]


def test_backfill_is_compacted_rolled_up_and_published(spark, tmp_path, run):
    poll_row = (7, "Comet", 20, "2026-04-10T06:00:00Z")
    write_files(
        tmp_path, {"polls/fun_pier_2026-04-10.csv": make_poll_csv(poll_row, poll_row)}
    )
    create_df(schemas.LIVE_SNAPSHOTS).write.parquet(f"{tmp_path}/responses")
    run("read-polls --polls @polls --output @lines", with_tables=False)
    assert values(spark.read.parquet(f"{tmp_path}/lines"), "line_no") == [2, 3]
    assert (
        run(
            "backfill-parks --polls @polls --table @facts --start 2026-04-01 --end 2026-04-30"
        )["files_loaded"]
        == 1
    )
    assert (
        run("compact --table @facts --output @new", with_tables=False)["rows_removed"]
        == 1
    )
    assert (
        run("refresh-rollups --readings @new/observations --rollup @sums --run first")[
            "buckets_written"
        ]
        == 1
    )
    run(
        "publish --table @new/observations --rollup @sums --snapshots @responses --output @views"
    )
    assert rows(
        read_dataset(spark, f"{tmp_path}/views", "daily_average"), "wait", "readings"
    ) == [(20, 1)]


def test_today_flag_uses_park_local_date(spark, tmp_path, run):
    now = datetime.now(UTC)
    hourly_readings = [
        make_reading(str(now + timedelta(hours=hours)), 5) for hours in range(-48, 49)
    ]
    observations(*hourly_readings).write.parquet(f"{tmp_path}/history")
    run("day --today --table @facts --history @history --output @today")
    assert spark.read.parquet(f"{tmp_path}/today").count() == 24


def test_sync_is_idempotent_and_feeds_today_and_day_views(spark, tmp_path, run):
    write_files(
        tmp_path,
        {
            "polls/_sun_bay.csv": make_poll_csv(
                (10, "Pêndulo", 20, "2026-04-10T15:00:00Z")
            )
        },
    )
    assert [
        run("sync --polls @polls --table @facts")["rows_appended"] for _ in range(2)
    ] == [1, 0]
    copy_report = run(
        "sync --polls @polls --table @facts --archive copy --missing-only"
    )
    assert (copy_report["files_new"], copy_report["rows_appended"]) == (1, 0)
    assert run("merge --table @facts", with_tables=False)["loads_merged"] == 0
    run("today --table @facts --park-id 1 --output @curve")
    assert rows(
        spark.read.parquet(f"{tmp_path}/curve"), "local_minute", "mean_wait"
    ) == [("12:00", 20)]
    run("day --table @facts --output @day")
    assert values(spark.read.parquet(f"{tmp_path}/day"), "wait_time") == [20]


def test_polls_exceeding_stream_lateness_limit_are_backfilled(tmp_path, run):
    for time in ("2026-04-10 15:00", "2026-04-10 14:29"):
        create_df(schemas.RAW_POLLS, make_poll(1, time, 5)).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")
        run(
            "stream-recent-polls --landing @landing --output @out --checkpoint @run --lateness 0.5",
            with_tables=False,
        )
    assert (
        run("backfill-late-polls --output @out", with_tables=False)["rows_appended"]
        == 1
    )


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "resume-backfill" in capsys.readouterr().out

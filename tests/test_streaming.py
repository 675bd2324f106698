"""Streams fed in several deliveries, out of order, with a restart and a replayed batch after each."""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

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
    crash_at_call,
    parse_utc,
    values,
)
from waitlens import folders, schemas
from waitlens.analytics.crowds import daily_waits
from waitlens.operators.local_time import localize_observations
from waitlens.sources.curated import read_csv
from waitlens.sources.facts import FactTable
from waitlens.sources.tables import stream_parquet
from waitlens.sources.text_files import stream_text_files
from waitlens.streaming import changes, ingest, views, watermarked
from waitlens.streaming.runner import Run

HOUR = timedelta(hours=1)


def delete_last_commit(checkpoint: Path) -> None:
    """Make the checkpoint look as if the stream had died right after storing its last batch."""
    last = max((checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Deliver batches of rows one by one, starting the job anew for each."""

    def deliver(
        table: str, job: Callable[[DataFrame, Run], object], *deliveries: list[tuple]
    ) -> None:
        landing = tmp_path / "landing"
        checkpoint = tmp_path / "checkpoint"
        for delivery in deliveries:
            if checkpoint.exists():
                delete_last_commit(checkpoint)
            create_df(schemas.TABLES[table], *delivery).write.mode("append").parquet(
                str(landing)
            )
            job(stream_parquet(spark, str(landing), table), Run(str(checkpoint)))

    return deliver


def test_each_response_is_collected_and_backed_up_once(
    spark, tmp_path, world, feed, caplog
):
    caplog.set_level("INFO", logger="waitlens")
    table = FactTable(spark, f"{tmp_path}/facts")
    backup = f"{tmp_path}/backup"
    twice_listed = (
        5,
        1,
        parse_utc("2026-04-10 12:00:00.25"),
        payload((10, True, 5), (10, True, 5)),
    )
    late = (1, 99, parse_utc("2026-03-01"), payload((None, None, 7)))
    feed(
        "live_snapshots",
        lambda stream, run: ingest.collect_snapshots(
            stream, world.parks, table, backup, run
        ),
        [twice_listed, twice_listed, (6, 1, parse_utc("2026-04-10"), "<html>")],
        [twice_listed, late],
    )
    assert rows(table.read(), "park_name", "land", "wait_time", "timezone") == [
        (None, "N/A", 7, "UTC"),
        *[("Sun Bay", "N/A", 5, "America/Sao_Paulo")] * 2,
    ]
    assert rows(read_csv(spark, backup, schemas.OBSERVATIONS)) == rows(table.read())
    assert '"bad_payloads": 1' in caplog.text
    assert rows(table.ledgers()["snapshots"]) == [(1, False), (5, False), (6, True)]


def test_arriving_poll_files_add_only_missing_keys(spark, tmp_path, world):
    table = FactTable(spark, f"{tmp_path}/facts")
    landing = tmp_path / "landing"
    table.append(observations(make_reading("2026-04-10 15:00:00.2", 1)), "earlier")
    landing.mkdir()

    def catch_up(checkpoint: str) -> None:
        files = stream_text_files(spark, str(landing))
        ingest.merge_poll_files(
            files, world.parks, table, Run(f"{tmp_path}/{checkpoint}")
        )

    known = (10, "x", 2, "2026-04-10T15:00:00.9")
    new = (10, "x", 3, "2026-04-10T15:05:00")
    (landing / "sun_bay_1.csv").write_text(make_poll_csv(known, new, new))
    (landing / "sun_bay_2.csv").write_bytes(b"\xff")
    (landing / "zoo.csv").write_text(make_poll_csv((1, "x", 9, "2026-04-10T15:00:00")))
    with crash_at_call(folders.Draft, "publish"), pytest.raises(
        Exception, match=Stop.__name__
    ):
        catch_up("first")
    catch_up("first")
    (landing / "SUNBAY_old.csv").write_text(
        make_poll_csv(new, (10, "x", 4, "2025-01-01T15:00:00"))
    )
    catch_up("started-over")
    assert values(table.read(), "wait_time") == [1, 3, 4]


def test_the_first_poll_to_arrive_stays_however_late_the_others_are(
    spark, tmp_path, feed
):
    table = ingest.minute_poll_table(spark, f"{tmp_path}/minutes")
    feed(
        "raw_polls",
        lambda stream, run: ingest.dedupe_polls(stream, table, run),
        [make_poll(5, "2025-01-01 15:35:50", 1), make_poll(6, "2026-04-10 15:00", 2)],
        [
            make_poll(1, "2025-01-01 15:35:00", 3),
            make_poll(2, "2024-01-01 10:00", 4),
            make_poll(3, None, 5),
        ],
    )
    assert values(table.read(), "wait_time") == [1, 2, 4]


def test_polls_are_cleaned_as_they_arrive(spark, tmp_path, world, feed):
    path = tmp_path / "clean"
    feed(
        "raw_polls",
        lambda stream, run: ingest.clean_poll_stream(stream, world, str(path), run),
        [
            make_poll(1, "2026-05-01 15:00", 0),
            make_poll(2, "2026-05-01 15:00", 5, ride=99),
        ],
        [make_poll(3, "2026-04-10 15:00:00.5", 5), make_poll(4, "2026-04-11 15:00", 5)],
    )
    assert rows(
        ingest.read_clean_polls(spark, str(path)), "line_no", "is_open", "local_time"
    ) == [
        (1, False, datetime(2026, 5, 1, 12)),
        (3, True, datetime(2026, 4, 10, 12, 0, 0, 500_000)),
    ]
    assert (path / "park_id=1/year=2026/month=4").is_dir()


def test_a_board_follows_only_newer_responses(spark, tmp_path, world, feed):
    table = views.board_table(spark, f"{tmp_path}/boards")
    two_rides = payload((99, True, 5), (10, True, 5), (11, True, 0))
    feed(
        "live_snapshots",
        lambda stream, run: views.maintain_live_board(stream, world.rides, table, run),
        [(park, park, parse_utc("2026-04-10 12:00"), two_rides) for park in (1, 2, 3)],
        [
            (4, 1, parse_utc("2026-04-10 11:00"), payload((12, True, 90))),
            (5, 2, parse_utc("2026-04-10 13:00"), payload((11, True, 15))),
            (6, 3, parse_utc("2026-04-10 13:00"), None),
        ],
    )
    board = rows(table.read(), "park_id", "position", "ride_id", "really_open")
    assert board == [(1, 1, 10, True), (1, 2, 11, False), (2, 1, 11, True)]


EARLY_READINGS = [
    make_reading("2025-01-01 15:00", 20, name=None),
    make_reading("2026-04-10 15:00", 0),
]
LATE_READINGS = [
    make_reading("2025-01-01 15:14:59", 25, name=None),
    make_reading("2025-01-01 15:01", None, name="Sky Tower"),
]


def test_a_late_reading_revises_its_own_day(spark, tmp_path, world, feed):
    table = views.daily_average_table(spark, f"{tmp_path}/days")
    feed(
        "observations",
        lambda stream, run: views.maintain_daily_average(
            stream, world.parks, table, run
        ),
        EARLY_READINGS,
        LATE_READINGS,
    )
    expected = daily_waits(
        localize_observations(
            observations(*EARLY_READINGS, *LATE_READINGS), world.parks
        )
    )
    assert rows(table.read(), *expected.columns) == rows(expected)
    assert values(table.read(), "wait") == [23]


def test_a_late_reading_revises_its_own_bucket(spark, tmp_path, world, feed):
    table = views.bucket_table(spark, f"{tmp_path}/buckets")

    def job(stream: DataFrame, run: Run) -> None:
        views.maintain_buckets(stream, world.parks, world.aliases, table, run)

    feed("observations", job, EARLY_READINGS, LATE_READINGS)
    assert rows(
        views.compute_bucket_means(table.read()), "name", "readings", "wait", "stopped"
    ) == [
        (None, 2, 23, False),
        ("Pêndulo", 1, 0, True),
        ("Sky Drop", 1, None, True),
    ]


def test_a_late_poll_can_move_a_change_across_midnight(spark, tmp_path, feed):
    status_log = changes.StatusLog.at(spark, f"{tmp_path}/status")

    def deliver(*polls: tuple) -> list[tuple]:
        feed(
            "raw_polls",
            lambda stream, run: changes.track_status_changes(stream, status_log, run),
            list(polls),
        )
        return rows(status_log.read(), "changed_at", "change")

    assert deliver(
        make_poll(1, "2026-03-31 23:40", 10), make_poll(2, "2026-04-01 00:10", 0)
    ) == [(parse_utc("2026-04-01 00:10"), "stopped")]
    assert deliver(make_poll(3, "2026-03-31 23:50", 0)) == [
        (parse_utc("2026-03-31 23:50"), "stopped")
    ]


def test_status_changes_do_not_depend_on_arrival_order(spark, tmp_path, feed):
    chance = random.Random(2)
    times = [
        str(datetime(2026, 4, 10) + timedelta(minutes=10 * chance.randrange(500)))
        for _ in range(600)
    ]
    polls = [
        make_poll(line, time, chance.choice([0, 5, 5, None]))
        for line, time in enumerate(sorted(times))
    ]
    status_log = changes.StatusLog.at(spark, f"{tmp_path}/status")
    deliveries = polls[300::2], polls[:150], polls[301::2] + polls[150:300]
    feed(
        "raw_polls",
        lambda stream, run: changes.track_status_changes(stream, status_log, run),
        *deliveries,
    )
    at_once = changes.detect_status_changes(
        changes.derive_ride_states(create_df(schemas.RAW_POLLS, *polls))
    )
    assert rows(status_log.read()) == rows(at_once) != []


def test_a_watermark_drops_repeats_and_very_late_polls(spark, tmp_path, feed):
    def job(stream: DataFrame, run: Run) -> None:
        run.start(
            watermarked.dedupe_polls_within_watermark(stream).writeStream.option(
                "path", f"{tmp_path}/out"
            )
        )

    first = [make_poll(1, "2026-04-10 15:00:10", 1)]
    second = [
        make_poll(2, "2026-04-10 15:00:50", 2),
        make_poll(3, "2026-04-10 14:00", 3),
        make_poll(4, "2026-04-09 15:00", 4),
    ]
    feed("raw_polls", job, first, second)
    assert values(spark.read.parquet(f"{tmp_path}/out"), "wait_time") == [1, 3]


def test_a_tumbling_window_is_emitted_once_the_watermark_passes(
    spark, tmp_path, world, feed
):
    def job(stream: DataFrame, run: Run) -> None:
        cells = watermarked.compute_tumbling_window_waits(
            stream, world.parks, world.aliases, minutes=30
        )
        run.start(cells.writeStream.option("path", f"{tmp_path}/out"))

    second = [make_reading("2026-04-10 15:29", 25), make_reading("2026-04-10 20:00", 5)]
    feed("observations", job, [make_reading("2026-04-10 15:00", 20)], second)
    emitted = spark.read.parquet(f"{tmp_path}/out")
    assert rows(emitted, "window_start", "readings", "wait") == [
        (parse_utc("2026-04-10 15:00"), 2, 23)
    ]


def test_late_polls_are_set_aside_and_backfilled_once(spark, tmp_path, feed):
    target = watermarked.Target.for_polls(spark, f"{tmp_path}/recent")

    def deliver(*deliveries: list[tuple]) -> None:
        feed(
            "raw_polls",
            lambda polls, run: watermarked.dedupe_recent_polls(
                polls, target, HOUR, run
            ),
            *deliveries,
        )

    # Each poll's wait is its place in the order of arrival.
    deliver(
        [
            *[make_poll(9, "2026-04-10 15:00:30", 0)] * 2,
            make_poll(8, "2026-04-01", 1),
            make_poll(7, "2030-01-01", 2, ride=None),
        ],
        [
            make_poll(1, "2026-04-10 15:00:10", 3),
            make_poll(2, "2026-04-10 14:00:00", 4),
            make_poll(6, "2026-04-10 13:59:59", 5),
            make_poll(3, "2026-04-01", 6),
        ],
        [make_poll(4, "2026-04-10 13:59:00", 7), make_poll(5, None, 8)],
    )
    assert [
        watermarked.backfill_late_polls(target).figures["rows_appended"]
        for _ in range(2)
    ] == [1, 0]
    deliver([make_poll(10, "2026-04-10 13:59:01", 9), make_poll(11, "2025-01-01", 10)])
    assert watermarked.backfill_late_polls(target).figures == {
        "late_ride_minutes": 2,
        "rows_appended": 1,
    }
    assert rows(
        watermarked.get_poll_outcomes(target), "wait_time", "fate", "backfilled"
    ) == [
        (0, "kept", False),
        (0, "repeated", False),
        (1, "kept", False),
        (2, "incomplete", False),
        (3, "repeated", False),
        (4, "kept", False),
        (5, "late", True),
        (6, "late", False),
        (7, "late", False),
        (8, "incomplete", False),
        (9, "late", False),
        (10, "late", True),
    ]
    with track_records_read(spark) as counts:
        assert values(
            target.table.read_loads_since(target.watermark(HOUR)), "wait_time"
        ) == [0, 4]
    assert max(counts) < target.table.read().count() == 5


def test_kept_polls_are_read_back_once_per_batch(spark, tmp_path):
    target = watermarked.Target.for_polls(spark, f"{tmp_path}/recent")
    polls = [make_poll(line, "2026-04-10", 5, ride=line % 40) for line in range(50)]
    create_df(schemas.RAW_POLLS, *polls).write.parquet(f"{tmp_path}/landing")
    stream = stream_parquet(spark, f"{tmp_path}/landing", "raw_polls")
    with track_records_read(spark) as counts:
        watermarked.dedupe_recent_polls(
            stream, target, HOUR, Run(f"{tmp_path}/checkpoint")
        )
    assert (target.table.read().count(), target.aside.read().count()) == (40, 10)
    assert sum(counts) == 2 * 50 + 40


def test_polls_with_nulls_and_copies_each_get_one_fate(spark, tmp_path, feed):
    target = watermarked.Target.for_polls(spark, f"{tmp_path}/recent")
    unnamed = make_poll(None, "2026-04-10", None, file=None)
    parkless = make_poll(1, "2026-04-10", 1, park=None)
    same_line = [make_poll(2, "2026-04-10", wait, ride=11) for wait in (3, 2)]
    feed(
        "raw_polls",
        lambda polls, run: watermarked.dedupe_recent_polls(polls, target, HOUR, run),
        [parkless, parkless],
        [],
        [unnamed, unnamed, *same_line],
        [unnamed],
    )
    assert watermarked.backfill_late_polls(target).figures == {
        "late_ride_minutes": 0,
        "rows_appended": 0,
    }
    assert rows(watermarked.get_poll_outcomes(target), "wait_time", "fate") == [
        (None, "kept"),
        (None, "repeated"),
        (None, "repeated"),
        (1, "incomplete"),
        (1, "incomplete"),
        (2, "kept"),
        (3, "repeated"),
    ]


def test_a_stop_between_the_two_tables_loses_and_repeats_no_poll(spark, tmp_path):
    target = watermarked.Target.for_polls(spark, f"{tmp_path}/recent")
    create_df(
        schemas.RAW_POLLS, make_poll(1, "2026-04-10", 1), make_poll(2, "2026-04-10", 2)
    ).write.parquet(f"{tmp_path}/landing")
    job = (
        stream_parquet(spark, f"{tmp_path}/landing", "raw_polls"),
        target,
        HOUR,
        Run(f"{tmp_path}/checkpoint"),
    )
    with crash_at_call(folders.Draft, "publish", call=2), pytest.raises(
        Exception, match=Stop.__name__
    ):
        watermarked.dedupe_recent_polls(*job)
    watermarked.dedupe_recent_polls(*job)
    assert rows(watermarked.get_poll_outcomes(target), "wait_time", "fate") == [
        (1, "kept"),
        (2, "repeated"),
    ]


def test_late_readings_reach_their_buckets_by_the_backfill_alone(
    spark, tmp_path, world, feed
):
    target = watermarked.Target.for_buckets(spark, f"{tmp_path}/recent")

    def job(stream: DataFrame, run: Run) -> None:
        watermarked.maintain_recent_buckets(
            stream, world.parks, world.aliases, target, HOUR, run
        )

    def cells() -> list[tuple]:
        return rows(
            views.compute_bucket_means(target.table.read()), "name", "readings", "wait"
        )

    feed(
        "observations",
        job,
        EARLY_READINGS,
        [*LATE_READINGS, make_reading("2026-04-10 15:05", 10)],
    )
    assert cells() == [(None, 1, 20), ("Pêndulo", 2, 5)]
    assert [
        watermarked.backfill_late_buckets(target).figures["buckets_written"]
        for _ in range(2)
    ] == [2, 0]
    assert cells() == [(None, 2, 23), ("Pêndulo", 2, 5), ("Sky Drop", 1, None)]

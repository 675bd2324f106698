"""Tests for listing and reading files on executors and for incremental folder sync. All test files are synthetic."""

from __future__ import annotations

import os
from itertools import product
from unittest.mock import patch

import pytest

from tests.helpers import (
    Stop,
    observations,
    make_poll_csv,
    make_reading,
    rows,
    crash_at_call,
    data_file_mtimes,
    parse_utc,
    values,
    write_files,
)
from waitlens import folders
from waitlens.jobs import sync
from waitlens.jobs.sync import sync_poll_archive
from waitlens.sources import exports, task_files
from waitlens.sources.curated import list_month_partitions
from waitlens.sources.facts import FactTable
from waitlens.sources.text_files import list_files, get_relative_path


@pytest.fixture
def table(spark, tmp_path) -> FactTable:
    return FactTable(spark, f"{tmp_path}/facts")


def _make_polls_csv(*waits: int) -> str:
    return (
        make_poll_csv(*[(10, "Pêndulo", wait, "2026-04-10T15:00:00") for wait in waits])
        + "\n"
    )


@pytest.mark.parametrize("folders_per_task", [0, 3, 200])
def test_list_files_returns_each_file_once_for_any_task_size(
    spark, tmp_path, folders_per_task
):
    names = ["_x", ".y", "a b+%41#?", "é[1]*"]
    files = {
        "/".join(parts) + ".csv": "x" * depth
        for depth in range(4)
        for parts in product(names, repeat=depth + 1)
    }
    root = write_files(tmp_path / "_root 100%", {**files, "folder.csv/other.txt": "x"})
    listing_df = list_files(spark, f"{root}/", ["*.csv", "_*.csv"], folders_per_task)
    expected = sorted((name, len(text)) for name, text in files.items())
    assert rows(listing_df.select(get_relative_path(spark, root), "length")) == expected


def test_walk_defers_folders_beyond_task_limit(tmp_path):
    root = "file:" + write_files(
        tmp_path, {f"{number}/file": "x" for number in range(10)}
    )
    lengths = [
        length
        for _, length in task_files.walk([root, f"{root}/missing"], extra_folders=3)
    ]
    assert lengths == [1] * 3 + [None] * 7


@pytest.mark.parametrize("folders_per_task", [0, 200])
def test_list_files_follows_symlinks_and_skips_cycles(
    spark, tmp_path, folders_per_task
):
    write_files(tmp_path, {"polls/2026/a.csv": "x", "disk/b.csv": "x"})
    links = {
        "polls/2026/up": "polls",
        "polls/more": "disk",
        "disk/back": "polls",
        "polls/broken": "gone",
    }
    for link, target in links.items():
        (tmp_path / link).symlink_to(tmp_path / target)
    root = f"{tmp_path}/polls"
    listing_df = list_files(spark, root, folders_per_task=folders_per_task)
    assert rows(listing_df.select(get_relative_path(spark, root))) == [
        ("2026/a.csv",),
        ("more/b.csv",),
    ]


def test_read_lines_returns_each_listed_byte_once_for_any_split_size(tmp_path):
    content = b"ab\n\n\ncdefghij\r\nk\nlast"
    path = f"file:{write_files(tmp_path, {'a': content + b' line, grown since'})}/a"
    length = len(content)
    for size in range(1, length + 1):
        blocks = [
            task_files.read_lines(path, length, offset, min(offset + size, length))
            for offset in range(0, length, size)
        ]
        assert b"".join(blocks) == content
        assert all(block.endswith((b"\n", b"last")) for block in blocks if block)
    assert task_files.read_lines(path, 99, 0, 99) is None


def test_scans_include_paths_that_spark_treats_as_hidden(spark, tmp_path, world):
    names = [
        "_recovered/sun_bay/2025/03.csv",
        "sun_bay/2025/.04.csv",
        "sun_bay/2025/01.csv",
        "sun_bay/2025/_02.csv",
    ]
    root = write_files(
        tmp_path, {name: f"id\n{number}\n" for number, name in enumerate(names)}
    )
    scan = exports.scan_curated_waits(spark, root, world.parks)
    assert rows(
        exports.with_typed_ids_and_lineage(scan.rows, root), "id", "file_path"
    ) == list(enumerate(names))
    assert rows(scan.account(), "status", "rows") == [("ok", 1)] * 4
    assert values(exports.scan_poll_files(spark, root), "id") == [0, 1, 2, 3]


def test_list_month_partitions_returns_only_committed_partitions(spark, tmp_path):
    partition_path = "park_id=1/year=2026/month={}/{}".format
    files = [
        partition_path(4, "part-0.csv"),
        partition_path(5, ".part-0.csv.crc"),
        f".staging/{partition_path(6, 'part-0.csv')}",
        "_SUCCESS",
    ]
    assert rows(
        list_month_partitions(spark, write_files(tmp_path, dict.fromkeys(files, "x")))
    ) == [(1, 2026, 4)]


def test_sync_reports_every_file_and_loads_each_line_once(tmp_path, world, table):
    skipped = {
        "sun_bay_binary.csv": (b"id\n\xff", "unreadable"),
        "sun_bay_empty.csv": ("", "empty"),
        "sun_bay_nameless.csv": ("name\nx", "no_id"),
        "sun_bay_old.csv.bak": (_make_polls_csv(90), "not_csv"),
        "zoo.csv": (_make_polls_csv(91), "unknown_park"),
    }
    files = {
        "_in/.sun_bay.csv": _make_polls_csv(1, 1),
        "fun_pier.csv": _make_polls_csv(2),
        "sun_bay_cut.csv": _make_polls_csv(3, 4),
    }
    root = write_files(
        tmp_path / "polls",
        files | {name: content for name, (content, _) in skipped.items()},
    )
    with crash_at_call(folders.Draft, "publish"), pytest.raises(Stop):
        sync_poll_archive(root, world.parks, table)
    assert sync_poll_archive(root, world.parks, table).figures["files_new"] == 8

    changed = {
        "fun_pier.csv": _make_polls_csv(2, 5, 6),
        "sun_bay_cut.csv": _make_polls_csv(3),
        "sunbay.csv": _make_polls_csv(7),
    }
    write_files(tmp_path / "polls", changed)
    second_report = sync_poll_archive(root, world.parks, table)
    assert rows(
        second_report.detail("files")
        .filter("status = 'ok'")
        .drop("size_bytes", "status")
    ) == [
        ("_in/.sun_bay.csv", 1, "unchanged", 0, 0),
        ("fun_pier.csv", 3, "grown", 2, 11),
        ("sun_bay_cut.csv", 1, "shrunk", 0, 0),
        ("sunbay.csv", 1, "new", 1, 7),
    ]
    assert rows(second_report.detail("skipped_files")) == [
        (name, status) for name, (_, status) in skipped.items()
    ]
    assert values(table.read(), "wait_time") == [1, 1, 2, 3, 4, 5, 6, 7]
    assert (
        3,
        "Fun Pier",
        "N/A",
        10,
        "Pêndulo",
        6,
        True,
        parse_utc("2026-04-10 15:00"),
        "Asia/Kolkata",
    ) in rows(table.read())

    mtimes_before = data_file_mtimes(tmp_path / "facts")
    assert sync_poll_archive(root, world.parks, table).figures["files_examined"] == 0
    assert data_file_mtimes(tmp_path / "facts") == mtimes_before


def test_sync_retries_files_skipped_for_transient_reasons(tmp_path, world, table):
    files = {"fun_pier.csv": _make_polls_csv(1), "sun_bay.csv": _make_polls_csv(2)}
    root = write_files(tmp_path / "polls", files)

    def list_then_truncate_file(*args):
        listing_df = list_files(*args)
        os.truncate(f"{root}/sun_bay.csv", 0)
        return listing_df

    with patch.object(sync, "list_files", list_then_truncate_file):
        first_report = sync_poll_archive(
            root, world.parks.filter("park_id = 1"), table, archive="polls"
        )
    assert values(first_report.detail("skipped_files"), "status") == [
        "undelivered",
        "unknown_park",
    ]
    second_report = sync_poll_archive(
        write_files(tmp_path / "moved", files), world.parks, table, archive="polls"
    )
    assert (
        rows(second_report.detail("files"), "change", "rows_loaded")
        == [("unchanged", 1)] * 2
    )


def test_sync_defers_partial_lines_and_compacts_loads(tmp_path, world, table):
    content = _make_polls_csv(10, 20, 30, 40, 50).encode()
    mid_char_offsets = [
        offset + 1 for offset, byte in enumerate(content) if byte == "ê".encode()[0]
    ]
    for length in [*mid_char_offsets[1:], len(content)]:
        root = write_files(tmp_path / "polls", {"sun_bay.csv": content[:length]})
        assert (
            sync_poll_archive(root, world.parks, table, whole_lines=True).figures[
                "rows_appended"
            ]
            == 1
        )
    assert rows(table.read(), "wait_time", "ride_name") == [
        (wait, "Pêndulo") for wait in (10, 20, 30, 40, 50)
    ]
    assert [load.rows for load in table.contents().loads] == [4, 1]


@pytest.mark.parametrize("filtered", [False, True])
def test_missing_only_sync_skips_duplicates_and_existing_readings(
    tmp_path, world, table, filtered
):
    if filtered:
        table.keep_key_filters()
    table.append(observations(make_reading("2026-04-10 15:00:00.7", 1)), "collected")
    time_by_wait = {
        2: "15:00:00",
        3: "15:05:00.9",
        4: "15:05:00.1",
        5: "junk",
        6: "15:10:00",
    }
    lines = [
        (10, "Pêndulo", wait, f"2026-04-10T{time}")
        for wait, time in time_by_wait.items()
    ]
    initial_csv = make_poll_csv(*lines[:4]) + "\n"
    extended_csv = make_poll_csv(*lines) + "\n"

    def run_sync(files: dict[str, str]) -> list[tuple]:
        root = write_files(tmp_path / "polls", files)
        return rows(
            sync_poll_archive(root, world.parks, table, missing_only=True).detail(
                "line_counts"
            )
        )

    first_batch = {"sun_bay.csv": initial_csv, "_again/sun_bay.csv": initial_csv}
    assert run_sync(first_batch) == [
        ("_again/sun_bay.csv", 4, 3, 2, 1),
        ("sun_bay.csv", 4, 3, 0, 0),
    ]
    second_batch = {"sun_bay.csv": extended_csv, "sunbay.csv": extended_csv}
    assert run_sync(second_batch) == [
        ("sun_bay.csv", 1, 1, 1, 1),
        ("sunbay.csv", 5, 4, 2, 0),
    ]
    assert values(table.read(), "wait_time") == [1, 4, 6]

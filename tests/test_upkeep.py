"""Tests for automatic table compaction and the limits it puts on streaming and read costs."""

from __future__ import annotations

import math
import random
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.helpers import (
    Stop,
    create_df,
    observations,
    payload,
    make_reading,
    track_records_read,
    rows,
    crash_at_call,
    data_file_mtimes,
    parse_utc,
    values,
    write_files,
)
from waitlens import folders, schemas
from waitlens.jobs import serve
from waitlens.jobs.merge import merge_in_place, merge_loads
from waitlens.sources.contents import (
    MERGE_RATIO,
    MANIFEST_NAME,
    MAX_MERGE_ROWS,
    Contents,
    Load,
    format_batch_name,
    get_load_folder,
)
from waitlens.sources.facts import FactTable
from waitlens.sources.loads import UpsertTable
from waitlens.sources.tables import stream_parquet
from waitlens.streaming import ingest, views
from waitlens.streaming.runner import Run


def _make_response_stream(spark, base_dir: Path, *batches: list[tuple]):
    """Create a snapshot stream with one micro-batch per list of rows."""
    for batch in batches:
        create_df(schemas.LIVE_SNAPSHOTS, *batch).coalesce(1).write.mode(
            "append"
        ).parquet(f"{base_dir}/landing")
    return stream_parquet(
        spark, f"{base_dir}/landing", "live_snapshots", files_per_batch=1
    )


@pytest.mark.parametrize("sizes", [[1], [0, 5, 40, 2000]])
def test_load_count_and_write_amplification_grow_logarithmically(sizes):
    rng, manifest, stored_rows, rewritten_rows, max_loads = (
        random.Random(0),
        Contents(),
        0,
        0,
        0,
    )
    for batch_id in range(20_000):
        load = Load(
            manifest.last_number + 1,
            format_batch_name("feed", batch_id),
            rng.choice(sizes),
        )
        manifest, stored_rows = manifest.with_load(load), stored_rows + load.rows
        if to_merge := manifest.due_for_merge():
            merged = Load(
                load.number + 1, "merged", sum(entry.rows for entry in to_merge)
            )
            manifest, rewritten_rows = (
                manifest.with_load(merged, len(to_merge)),
                rewritten_rows + merged.rows,
            )
        max_loads = max(max_loads, len(manifest.loads))
    assert sum(load.rows for load in manifest.loads) == stored_rows
    assert rewritten_rows <= stored_rows * math.log(stored_rows, MERGE_RATIO)
    assert max_loads < 80 and manifest.last_batches == {"feed": 19_999}


def test_compaction_skips_loads_at_max_merge_rows():
    loads = [
        Load(number, "any", row_count)
        for number, row_count in enumerate([MAX_MERGE_ROWS] * 9 + [5] * 4)
    ]
    assert Contents(tuple(loads)).due_for_merge() == tuple(loads[-4:])


def test_append_lists_bounded_number_of_paths_after_500k_batches(spark, tmp_path):
    # Simulate a year-old table with only the directories it would list. A crash has left one parent directory empty.
    for number in [
        *range(1, 500_000, 10_000),
        *range(500_000, 505_000, 100),
        *range(505_000, 505_050),
    ]:
        (tmp_path / get_load_folder(number)).mkdir(parents=True)
    (tmp_path / get_load_folder(505_100)).parent.mkdir()
    manifest = Contents().with_load(
        Load(505_050, format_batch_name("feed", 500_000), 0)
    )
    table = FactTable(
        spark,
        write_files(
            tmp_path,
            {f"{get_load_folder(505_050)}/{MANIFEST_NAME}": manifest.as_note()},
        ),
    )
    original_matches = folders.matches
    listings = []
    batch_df = observations(make_reading("2026-04-10", 5))

    def spy_matches(*args) -> list[str]:
        listings.append(original_matches(*args))
        return listings[-1]

    with patch.object(folders, "matches", spy_matches):
        assert table.append(batch_df, format_batch_name("feed", 500_001)) == 1
    assert sum(map(len, listings)) < 200
    assert [
        table.append(batch_df, format_batch_name("feed", number))
        for number in (7, 500_001)
    ] == [0, 0]
    assert table.append(batch_df, format_batch_name("other", 7)) == 1


def test_in_place_compaction_is_transparent_to_readers_and_skips_large_loads(
    spark, tmp_path
):
    table = FactTable(spark, str(tmp_path))
    ledger_schema = "file_path string"

    def append_batches(batch_ids: range) -> list[int]:
        return [
            table.append(
                observations(make_reading("2026-04-10", n)),
                f"day-{n}",
                {"files": create_df(ledger_schema, (f"{n}",))},
            )
            for n in batch_ids
        ]

    append_batches(range(4))
    pre_merge_df = table.read()
    with crash_at_call(folders.Draft, "publish"), pytest.raises(Stop):
        table.merge_small_loads()
    assert len(table.loads()) == 4
    [merged_folder] = merge_in_place(table).figures["load_folders"]
    mtimes_before = data_file_mtimes(tmp_path)
    assert append_batches(range(2, 8)) == [0, 0, 1, 1, 1, 1]
    assert (table.merge_small_loads(), table.merge_small_loads()) == (4, 0)
    assert [load.rows for load in table.contents().loads] == [
        4,
        4,
    ] and table.load_folders()[0] == merged_folder
    assert mtimes_before.items() <= data_file_mtimes(tmp_path).items()
    assert values(pre_merge_df, "wait_time") == [0, 1, 2, 3]
    assert values(FactTable(spark, str(tmp_path)).read(), "wait_time") == list(range(8))
    assert values(table.ledgers()["files"], "file_path") == list("01234567")


def test_compacting_recent_upserts_preserves_updates_and_deletes(spark, tmp_path):
    schema = schemas.schema(park_id=schemas.LONG, value=schemas.LONG)
    table = UpsertTable(spark, str(tmp_path), schema, group=["park_id"])
    table.upsert(create_df(schema, *[(park_id, 0) for park_id in range(9)]), "all")
    table.upsert(create_df(schema), "emptied", groups=create_df("park_id long", (0,)))
    for value in (1, 2, 3):
        table.upsert(create_df(schema, (1, value)), f"change-{value}")
    assert table.merge_small_loads() == 4
    assert [load.rows for load in table.contents().loads] == [9, 1]
    assert rows(table.read()) == [(1, 3), *[(park_id, 0) for park_id in range(2, 9)]]


def test_collector_auto_compacts_and_recovers_from_crash_during_compaction(
    spark, tmp_path, world
):
    table = FactTable(spark, f"{tmp_path}/facts")
    config = Run(f"{tmp_path}/checkpoint")
    responses = [
        [(n, 1, parse_utc(f"2026-04-10 15:0{n}"), payload((10, True, n)))]
        for n in range(8)
    ]
    stream = _make_response_stream(spark, tmp_path, *responses)
    with crash_at_call(folders.Draft, "publish", call=5), pytest.raises(
        Exception, match=Stop.__name__
    ):
        ingest.collect_snapshots(stream, world.parks, table, None, config)
    assert [load.rows for load in table.contents().loads] == [1, 1, 1, 1]
    ingest.collect_snapshots(stream, world.parks, table, None, config)
    assert [load.rows for load in table.contents().loads] == [4, 4]

    merge_loads(table, f"{tmp_path}/moved")
    moved_table = FactTable(spark, f"{tmp_path}/moved")
    [stream_name] = [
        name
        for name in moved_table.contents().last_batches
        if name.startswith("stream")
    ]
    assert [
        moved_table.has(format_batch_name(stream_name, number)) for number in (0, 7, 8)
    ] == [True, True, False]
    replay_stream = stream_parquet(spark, f"{tmp_path}/landing", "live_snapshots")
    ingest.collect_snapshots(
        replay_stream, world.parks, moved_table, None, Run(f"{tmp_path}/started-over")
    )
    assert values(moved_table.read(), "wait_time") == list(range(8))


def test_board_read_scans_bounded_number_of_rows_after_many_batches(
    spark, tmp_path, world
):
    table = views.board_table(spark, f"{tmp_path}/boards")
    park_ids = (1, 2)
    num_batches = 12

    def make_response(batch_id: int) -> list[tuple]:
        rides_payload = payload((10, True, batch_id), (11, True, 5))
        return [
            (
                batch_id,
                park_ids[batch_id % 2],
                parse_utc(f"2026-04-10 15:{batch_id:02d}"),
                rides_payload,
            )
        ]

    stream = _make_response_stream(
        spark, tmp_path, *map(make_response, range(num_batches))
    )
    views.maintain_live_board(stream, world.rides, table, Run(f"{tmp_path}/checkpoint"))
    with track_records_read(spark) as records_read:
        board = rows(table.read(), "park_id", "ride_id", "wait_time")
    assert board == [(1, 10, 10), (1, 11, 5), (2, 10, 11), (2, 11, 5)]
    assert max(records_read) <= MERGE_RATIO * len(board) < 2 * num_batches


def test_latest_day_queries_scan_only_index_and_recent_days(spark, tmp_path, world):
    late_rows = [
        make_reading(f"2025-{month:02d}-10 15:00", 5)
        for month in range(1, 13)
        for _ in range(50)
    ]
    inactive_park_row = make_reading("2024-01-01 03:00", 8, park=2)
    observations(
        inactive_park_row,
        make_reading(None, 1),
        make_reading("2027-01-01", 1, park=None),
    ).write.parquet(f"{tmp_path}/history")
    table = FactTable(spark, f"{tmp_path}/facts").start_from(f"{tmp_path}/history")
    today_rows = [
        make_reading("2026-04-30 03:00", 10),
        make_reading("2026-05-01 02:59:59", 20),
        make_reading("2026-05-01 02:59", None),
    ]
    table.append(
        observations(*today_rows, make_reading("2026-04-30 02:59", 99)), "recent"
    )
    table.append(observations(*late_rows), "late")
    with track_records_read(spark) as records_read:
        assert rows(serve.today_curve(table, world.parks)) == [
            (1, date(2026, 4, 30), "00:00", 10, 1, 604),
            (1, date(2026, 4, 30), "23:59", 20, 2, 604),
            (2, date(2023, 12, 31), "22:00", 8, 1, 1),
        ]
        assert values(
            serve.today_curve(table, world.parks, park_id=2), "mean_wait"
        ) == [8]
        assert set(values(serve.park_day_charts(table, world, 1), "local_date")) == {
            date(2026, 4, 30)
        }
    assert max(records_read) < 50
    assert serve.today_curve(
        FactTable(spark, f"{tmp_path}/none"), world.parks
    ).isEmpty()

"""Test readers and table storage against the real file system. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import json
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, substring_index

from tests.helpers import (
    POLL_HEADER,
    create_df,
    observations,
    make_reading,
    rows,
    settings_of,
    data_file_mtimes,
    parse_utc,
    values,
    write_files,
)
from waitlens import schemas, scratch
from waitlens.plans import warehouse
from waitlens.quality.files import build_poll_file_audit
from waitlens.sources import curated, exports, loose_csv
from waitlens.sources.facts import FactTable
from waitlens.sources.jsonl import read_jsonl, write_jsonl
from waitlens.sources.loads import UpsertTable
from waitlens.sources.loose_csv import parse_files, scan_csv_tree, skipped_files
from waitlens.sources.text_files import list_files, scan_text_files

EDGE_CASE_NAMES = [
    " padded\t",
    'a "quote", a comma; more',
    "back\\slash\\",
    "a\rb\nc\r\n",
    "#1",
    "",
    None,
    "ゴ™\u2028",
]
MIXED_FILES = {
    "2026-04/a+b (1).csv": f'{POLL_HEADER}\n1.0,"Up, ""Down""",TRUE,5\n\n2,long,true,5,,,extra\n{POLL_HEADER}\n',
    "deep/er/forêt's.csv": '\ufeffcollected_at;odd;name;"id"\r\n2026-04-01 10:00:00;x;" a;b ";3\r\nsoon;;"";x\r\n',
    "no_id.csv": "ID,name\n4,x\n",
    "header_only.csv": f"{POLL_HEADER}\r\n\r\n",
    "binary.csv": b"id,name\n5,fine\n5,\xff\xfe\n",
    "old.csv.bak": "id\n6\n",
    "zero.csv": "",
}


def test_reads_mixed_csv_dialects_into_one_table(spark, tmp_path):
    root = write_files(tmp_path, MIXED_FILES)
    file_name = substring_index("file_path", "/", -1)
    lines_df = exports.scan_poll_files(spark, root).select(
        file_name, "line_no", "id", "name", "is_open", "collected_at"
    )
    assert rows(lines_df) == [
        ("a+b (1).csv", 2, 1, 'Up, "Down"', True, None),
        ("a+b (1).csv", 5, None, "name", None, None),
        ("forêt's.csv", 2, 3, " a;b ", None, parse_utc("2026-04-01 10:00")),
        ("forêt's.csv", 3, None, None, None, None),
    ]
    assert rows(
        skipped_files(scan_text_files(spark, root)).select(file_name, "status")
    ) == [
        ("binary.csv", "unreadable"),
        ("header_only.csv", "empty"),
        ("no_id.csv", "no_id"),
        ("old.csv.bak", "not_csv"),
        ("zero.csv", "empty"),
    ]
    audit_df = build_poll_file_audit(scan_text_files(spark, root, ["a+*", "*(1).csv"]))
    assert rows(audit_df, "data_lines", "long_lines", "short_lines", "rows_read") == [
        (3, 1, 1, 2)
    ]


def test_input_splits_preserve_rows_and_line_numbers(spark, tmp_path):
    large_csv = "name;id\r\n" + "".join(
        f"é{'x' * (n % 7)};{n}\r\n" + "\n" * (n % 2) for n in range(300)
    )
    root = write_files(tmp_path, {**MIXED_FILES, "large.csv": large_csv})
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": 150}):
        split_scan = scan_csv_tree(spark, root, schemas.POLL_LINE)
    assert rows(split_scan.rows.filter("bad_lines = 0").drop("bad_lines")) == rows(
        exports.scan_poll_files(spark, root)
    )
    assert rows(split_scan.rows.filter("bad_lines = 1"), "id", "name") == [(5, "fine")]


def test_scan_reports_every_file_and_invalid_byte_drops_only_its_line(
    spark, tmp_path, world
):
    def list_files_then_delete_one(*args):
        listing = list_files(*args)
        (tmp_path / "sun_bay/2025/07.csv").unlink()
        return listing

    contents = {
        "sun_bay/2025/01.csv": b"id,name\n1,P\xeandulo\n"
        + b"2.0,fine\n" * 1000
        + b"3,too,long\n",
        "sun_bay/2025/02 + é.csv": "",
        "sun_bay/2025/03.csv": "\ufeffid,name\r\n",
        "sun_bay/2025/04.csv": b"\xff\n1\n",
        "sun_bay/2025/05.csv": "name\nx\n",
        "sun_bay/2025/07.csv": "id\n9\n",
        "sunbay/2025/06.csv": "id\n4",
        "zoo/2025/01.csv": "id\n5\n",
    }
    with patch.object(loose_csv, "list_files", list_files_then_delete_one):
        scan = exports.scan_curated_waits(
            spark, write_files(tmp_path, contents), world.parks
        )
    assert [record[1:] for record in rows(scan.account())] == [
        ("ok", 1000, 1, 1),
        *[("empty", 0, 0, 0)] * 2,
        ("unreadable", 0, 1, 0),
        ("no_id", 0, 0, 0),
        ("unreadable", 0, 0, 0),
        ("ok", 1, 0, 0),
        ("unknown_park", 1, 0, 0),
    ]
    typed_df = exports.with_typed_ids_and_lineage(scan.rows, str(tmp_path)).distinct()
    assert rows(typed_df, "file_path", "month_file", "park_id", "id", "bad_lines") == [
        ("sun_bay/2025/01.csv", "01", 1, 2, 1),
        ("sunbay/2025/06.csv", "06", 1, 4, 0),
        ("zoo/2025/01.csv", "01", None, 5, 0),
    ]


def test_malformed_calendar_or_curated_csv_raises(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "calendar/a.csv": b"park_id,cal_date\n1,2026-04-10\n\xe9\n",
            "store/a.csv": "id\n7.0\n",
        },
    )
    with pytest.raises(ValueError, match="calendar"):
        exports.scan_operating_calendar(spark, f"{tmp_path}/calendar")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        curated.read_csv(
            spark, f"{tmp_path}/store", schemas.schema(id=schemas.LONG)
        ).collect()


def test_skips_files_truncated_or_deleted_after_listing(spark, tmp_path):
    contents = {
        "cut_off.csv": "id\n9\n8\n",
        "gone.csv": "id\n1\n",
        "here.csv": "id\n2\n",
    }
    files_df = scan_text_files(spark, write_files(tmp_path, contents))
    (tmp_path / "cut_off.csv").write_text("id\n9\n")
    (tmp_path / "gone.csv").unlink()
    assert values(parse_files(files_df, schemas.POLL_LINE), "id") == [2]
    assert rows(skipped_files(files_df)) == [
        (f"file:{tmp_path}/{name}.csv", "unreadable") for name in ("cut_off", "gone")
    ]


@pytest.mark.parametrize("subfolder", ["", "missing"])
def test_empty_or_missing_directory_returns_empty_dataframe(spark, tmp_path, subfolder):
    lines_df = exports.scan_poll_files(spark, str(tmp_path / subfolder))
    assert (lines_df.count(), lines_df.columns) == (
        0,
        ["file_path", "line_no", *schemas.POLL_LINE.names],
    )
    assert scan_csv_tree(
        spark, str(tmp_path / subfolder), schemas.POLL_LINE
    ).rows.isEmpty()


FIELD_STRATEGY = st.text("ab ,;\"'\\$é\t", max_size=8)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY), min_size=40, max_size=40),
    st.sampled_from(",;"),
    st.booleans(),
)
def test_csv_writer_output_round_trips(pairs, delimiter, quote_all):
    records = [
        (name, ride_id, land)
        for ride_id, (name, land) in enumerate([*pairs, ('"x",' * 5000, "")])
    ]
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        delimiter=delimiter,
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    )
    writer.writerows([("name", "id", "land"), *records])
    parsed_df = parse_files(
        create_df(schemas.TEXT_FILES, ("a.csv", buffer.getvalue())), schemas.POLL_LINE
    )
    expected = [
        (ride_id, name or None, land or None) for name, ride_id, land in records
    ]
    assert rows(parsed_df, "id", "name", "land") == expected


def test_recovered_exports_map_columns_by_header(spark, tmp_path, world):
    write_files(
        tmp_path,
        {
            "legacy/sun_bay/chart.csv": "Ride,Date/Time,Wait Time\nPENDULO,2025-10-05 02:15,20\n",
            "legacy/unknown/chart.csv": "Ride,Date/Time,Wait Time\nOther,2025-03-01 10:00:00,5\n",
            "dumps/sun_bay/local.csv": "id,name,wait_time,data_local,hora_local\n10,P,5,2025-03-01,10:00\n",
            "exports/fun_pier/march.csv": "ride_name,date,time,wait_time\nP,2025-03-01,junk,5\n",
        },
    )
    legacy_scan = exports.scan_legacy_export(spark, f"{tmp_path}/legacy", world.parks)
    dump_scan = exports.scan_api_dump(spark, f"{tmp_path}/dumps", world.parks)
    split_scan = exports.scan_split_export(spark, f"{tmp_path}/exports", world.parks)

    def collect_known_park_rows(scan) -> list[tuple]:
        return rows(exports.rows_of_known_parks(scan).drop("file_path"))

    assert values(legacy_scan.files, "status") == ["ok", "unknown_park"]
    assert collect_known_park_rows(legacy_scan) == [
        (2, 1, "PENDULO", datetime(2025, 10, 5, 2, 15), 20)
    ]
    assert collect_known_park_rows(dump_scan) == [
        (2, 1, 10, "P", 5, None, date(2025, 3, 1), "10:00")
    ]
    assert collect_known_park_rows(split_scan) == [
        (2, 3, "P", date(2025, 3, 1), "junk", 5)
    ]


def test_reads_multi_park_and_single_park_calendar_csv(spark, tmp_path):
    hours_header = "park_open,park_opening_time,park_closing_time"
    write_files(
        tmp_path,
        {
            "all.csv": f"park_id,cal_date,{hours_header}\n7,2026-04-10,True,10:00:00,tbd\n",
            "one.csv": f"date,{hours_header}\n2026-04-10 00:00:00,TRUE,10:00:00,tbd\n",
        },
    )
    expected = [(7, date(2026, 4, 10), True, "10:00:00", "tbd")]
    assert (
        rows(exports.scan_operating_calendar(spark, f"{tmp_path}/all.csv")) == expected
    )
    assert (
        rows(exports.scan_operating_calendar(spark, f"{tmp_path}/one.csv", park_id=7))
        == expected
    )


def test_curated_store_round_trips_edge_case_strings(spark, tmp_path):
    records = [
        (n, name, None, 5, date(2026, 4, 10), "10:00:00", 1)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    df = create_df(schemas.schema(schemas.CURATED_LINE, park_id=schemas.LONG), *records)
    curated.write_monthly(df, str(tmp_path))
    assert rows(curated.read_monthly(spark, str(tmp_path)), *df.columns) == records


def test_jsonl_round_trips_with_explicit_nulls(spark, tmp_path):
    def make_readings(timestamp: str) -> list[tuple]:
        return [
            (None,) * 9,
            *[
                make_reading(timestamp, 5, ride=2**62 + n, name=name)
                for n, name in enumerate(EDGE_CASE_NAMES)
            ],
        ]

    path = tmp_path / "export"
    write_jsonl(observations(*make_readings("2026-04-10 13:00:00.9")), str(path))
    assert rows(read_jsonl(spark, str(path))) == make_readings("2026-04-10 13:00:00")
    records = [
        json.loads(line)
        for file in data_file_mtimes(path)
        for line in file.read_bytes().splitlines()
    ]
    assert all(list(record) == schemas.OBSERVATIONS.names for record in records)
    assert {record["timestamp_utc"] for record in records} == {
        None,
        "2026-04-10 13:00:00",
    }
    with pytest.raises(FileExistsError):
        write_jsonl(observations(), str(path))


def test_export_writes_gzip_files_within_row_limit(spark, tmp_path, monkeypatch):
    source_df = observations(
        *[make_reading("2026-04-10 13:00", wait) for wait in range(1000)]
    )
    source_df.coalesce(1).write.parquet(f"{tmp_path}/observations.parquet")
    monkeypatch.setattr(
        warehouse, "scratch_path", lambda spark, label: f"{tmp_path}/{label}"
    )
    monkeypatch.setattr("waitlens.sources.jsonl.ROWS_PER_FILE", 400)
    assert rows(warehouse.export_jsonl(spark, str(tmp_path))) == rows(source_df)
    compressed = [
        file.read_bytes() for file in sorted(data_file_mtimes(tmp_path / "export"))
    ]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert [len(content.splitlines()) for content in decompressed] == [400, 400, 200]
    assert sum(map(len, compressed)) * 10 < sum(map(len, decompressed))


def test_empty_export_writes_no_lines(spark, tmp_path):
    write_jsonl(observations(), f"{tmp_path}/export")
    assert not any(file.read_bytes() for file in data_file_mtimes(tmp_path))
    assert read_jsonl(spark, f"{tmp_path}/export").count() == 0


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = FactTable(spark, str(tmp_path))
    batch_df = observations(
        make_reading("2026-03-31 23:59:59", 1),
        make_reading("2026-04-01", 2),
        make_reading(None, 3),
    )
    failing_df = batch_df.repartition(3).withColumn(
        "land", expr("if(wait_time = 2, raise_error('lost'), land)")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(batch_df, "first", {"files": failing_df})
    assert list(tmp_path.iterdir()) == []
    assert table.append(batch_df, "first") == 3
    assert table.append(batch_df, "first") == 0
    assert table.append(observations(), "nothing") == 0
    assert table.loads() == {"first": 1}
    assert rows(table.read()) == rows(batch_df)
    with pytest.raises(ValueError, match="load name"):
        table.append(batch_df, "../elsewhere")


def test_reopened_fact_table_includes_historical_data(spark, tmp_path):
    history_path = f"{tmp_path}/history"
    table_path = f"{tmp_path}/facts"
    observations(
        make_reading("2026-03-31 12:00", 1), make_reading("2026-03-20", 2)
    ).write.parquet(history_path)
    batch_df = observations(
        make_reading("2026-04-01 12:00", 3), make_reading("2026-04-01 12:00", 4, park=2)
    )
    FactTable(spark, table_path).start_from(history_path).append(batch_df, "april")
    reopened = FactTable(spark, table_path)
    assert values(reopened.read(), "wait_time") == [1, 2, 3, 4]
    assert values(reopened.read_loads("april"), "wait_time") == [3, 4]
    assert values(
        reopened.scan(park_id=1, local_date=date(2026, 4, 1)), "wait_time"
    ) == [1, 3]
    with pytest.raises(ValueError, match="already starts"):
        reopened.start_from(table_path)


def test_upsert_replaces_or_deletes_entire_groups(spark, tmp_path):
    schema = schemas.schema(park_id=schemas.LONG, value=schemas.STRING)
    table = UpsertTable(spark, str(tmp_path), schema, group=["park_id"])
    table.upsert(create_df(schema, (1, "a"), (1, "b"), (2, "c"), (3, "d")), "z-first")
    mtimes_before = data_file_mtimes(tmp_path)
    table.upsert(create_df(schema, (1, "e")), "y-second")
    table.upsert(create_df(schema), "x-third", groups=create_df("park_id long", (2,)))
    assert rows(table.read()) == [(1, "e"), (3, "d")]
    assert mtimes_before.items() <= data_file_mtimes(tmp_path).items()


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_data(spark):
    unscoped_df = scratch.materialize(spark.range(3), "outside")
    with scratch.scratch_scope(spark):
        scope_dir = Path(scratch.scratch_path(spark, "inside")).parent
        assert scope_dir.is_dir()
    assert not scope_dir.exists()
    assert unscoped_df.count() == 3
    assert str(scope_dir).startswith(spark.conf.get("spark.checkpoint.dir", ""))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(sparkContext=Mock(master="yarn"))
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(cluster_session, "anything")

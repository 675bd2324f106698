"""Helpers for building test inputs and collecting results. All parks, rides and files in the tests are synthetic."""

from __future__ import annotations

import json
import unicodedata
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow as pa
import pytest
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waitlens import schemas

POLL_HEADER = "id,name,is_open,wait_time,last_updated_api,collected_at"


def create_df(schema: StructType | str, *records: tuple) -> DataFrame:
    """Create a DataFrame from a schema and row tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with nulls first and timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*[column.to_pylist() for column in arrow_table.columns])
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in rows(df, column)]


def evaluate_expression(expression: Column, data_type: str, inputs) -> list:
    """Evaluate `expression` on each of `inputs`, supplied as column `x` of type `data_type`."""
    df = create_df(f"position int, x {data_type}", *enumerate(inputs))
    return [result for _, result in rows(df.select("position", expression))]


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_reading(
    timestamp: str | None,
    wait: int | None,
    park=1,
    ride=10,
    name="Pêndulo",
    is_open=True,
) -> tuple:
    """Build a row of the observations fact table."""
    return (
        park,
        "Sun Bay",
        "Cove",
        ride,
        name,
        wait,
        is_open,
        timestamp and parse_utc(timestamp),
        "America/Sao_Paulo",
    )


def observations(*readings: tuple) -> DataFrame:
    """Create an observations fact table from `make_reading` rows."""
    return create_df(schemas.OBSERVATIONS, *readings)


def make_poll(
    line_number: int,
    timestamp: str | None,
    wait: int | None,
    file="a.csv",
    park=1,
    ride=10,
    is_open=True,
) -> tuple:
    """Build a poll backup row, using `timestamp` as both the update time and the collection time."""
    return (
        file,
        line_number,
        park,
        ride,
        "Pêndulo",
        is_open,
        wait,
        timestamp and parse_utc(timestamp),
        timestamp and parse_utc(timestamp),
        None,
    )


def make_poll_csv(*records: tuple) -> str:
    """Build the contents of a poll CSV file from (id, name, wait, timestamp) tuples."""
    return "\n".join(
        [
            POLL_HEADER,
            *[
                f"{ride},{name},True,{wait},{timestamp},{timestamp}"
                for ride, name, wait, timestamp in records
            ],
        ]
    )


def payload(*rides: tuple) -> str:
    """Build a JSON feed response with top-level rides from (id, is_open, wait) tuples."""
    entries = [
        {"id": ride, "name": f"ride {ride}", "is_open": is_open, "wait_time": wait}
        for ride, is_open, wait in rides
    ]
    return json.dumps({"rides": entries})


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    """Write `files` under `root`, creating directories as needed, and return the root path."""
    for relative_path, content in files.items():
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def data_file_mtimes(root: Path) -> dict[Path, int]:
    """Return the modification time of each data file under `root`."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("part-*")}


class Stop(Exception):
    """Raised to simulate a crash in the middle of a job."""


def crash_at_call(target: object, name: str, call: int = 1):
    """Patch attribute `name` of `target` so that call number `call` raises `Stop` instead of running."""
    original = getattr(target, name)
    call_counter = count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop
        return original(*args, **kwargs)

    return patch.object(target, name, crashing_wrapper)


@contextmanager
def settings_of(spark: SparkSession, settings: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def track_records_read(spark: SparkSession):
    """Track the number of records each stage reads from files. The yielded list is populated on exit."""
    return _track_stage_metric(
        spark, lambda store, stage_id: store.lastStageAttempt(stage_id).inputRecords()
    )


def track_task_memory(spark: SparkSession):
    """Like `track_records_read`, but track each stage's peak per-task execution memory in MB."""

    def max_task_memory_mb(store, stage_id: int) -> float:
        tasks = store.taskList(stage_id, 0, 1000)
        peak_bytes = (
            tasks.apply(i).taskMetrics().get().peakExecutionMemory()
            for i in range(tasks.size())
        )
        return max(peak_bytes, default=0) / 1e6

    return _track_stage_metric(spark, max_task_memory_mb)


def track_task_shuffle_rows(spark: SparkSession):
    """Like `track_records_read`, but track each stage's maximum number of shuffle rows read by one task."""

    def max_task_shuffle_rows(store, stage_id: int) -> int:
        tasks = store.taskList(stage_id, 0, 1000)
        read_metrics = (
            tasks.apply(i).taskMetrics().get().shuffleReadMetrics()
            for i in range(tasks.size())
        )
        return max((metrics.recordsRead() for metrics in read_metrics), default=0)

    return _track_stage_metric(spark, max_task_shuffle_rows)


@contextmanager
def _track_stage_metric(spark: SparkSession, figure):
    sc = spark.sparkContext
    job_tag = uuid4().hex
    stage_metrics = []
    sc.addJobTag(job_tag)
    try:
        yield stage_metrics
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = [
        stage_id
        for stage_id in sorted(stage_ids)
        if sc.statusTracker().getStageInfo(stage_id)
    ]
    stage_metrics += [
        figure(scala_sc.statusStore(), stage_id) for stage_id in tracked_stage_ids
    ]


def folded(name: str) -> str:
    """Normalize a name to its match key without using Spark."""
    return (
        regex.sub(r"\P{ccc=0}", "", unicodedata.normalize("NFKD", name)).upper().strip()
    )


def unaccented(name: str) -> str:
    """Strip accents from a name without using Spark."""
    return regex.sub(r"\p{Mn}", "", unicodedata.normalize("NFD", name))


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def assert_matches_sql(df: DataFrame, duck, query: str) -> None:
    """Assert that `df` has the same columns, types and rows as a DuckDB query, within floating-point tolerance."""
    actual = duck.from_arrow(df.toArrow())
    expected = duck.sql(query)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    order_by = ", ".join(
        f'"{name}"' for name in sorted(df.columns, key=double_columns.__contains__)
    )
    actual, expected = (
        relation.order(order_by).to_arrow_table() for relation in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows > 0
    for name in df.columns:
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            assert actual[name].to_pylist() == (
                pytest.approx(expected_values, rel=1e-9)
                if name in double_columns
                else expected_values
            ), name

"""Incrementally sync the fact table with a directory in which poll files are created and appended to.

Along with the rows, a sync records each file's size and last loaded line. Both are committed atomically, so a sync
can be interrupted at any point and rerun. It only opens files whose size has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, try_sum

from waitlens import folders
from waitlens.operators.adapters import conform_schema
from waitlens.operators.dedupe import (
    READING_KEY,
    READ_ORDER,
    keep_first,
    with_reading_key,
)
from waitlens.operators.filters import drop_incomplete
from waitlens.operators.frames import empty_frame
from waitlens.operators.routing import route_files_to_parks
from waitlens.quality.files import build_load_audit
from waitlens.reports import Report, report
from waitlens.schemas import POLL_LINE, select_fields
from waitlens.scratch import materialize
from waitlens.sources.facts import LEDGER_SCHEMAS, FactTable
from waitlens.sources.loads import generate_load_name
from waitlens.sources.loose_csv import describe_files, parse_described_files
from waitlens.sources.text_files import (
    decode_utf8,
    list_files,
    get_relative_path,
    with_bytes,
)

CHANGES = ("new", "grown", "shrunk", "unchanged")

_LINE = select_fields(
    POLL_LINE, "id", "name", "is_open", "wait_time", "collected_at", "land"
)
_CHANGE = """
    CASE WHEN seen IS NULL THEN 'new' WHEN length > seen.size_bytes THEN 'grown'
         WHEN length < seen.size_bytes THEN 'shrunk' ELSE 'unchanged' END
"""
# Retry an unchanged file only if it was skipped for an external reason: a read failure, or a park unknown at the time.
_DUE = "change != 'unchanged' OR seen.status = 'undelivered' OR (seen.status = 'unknown_park' AND park_id IS NOT NULL)"


def _detect_file_changes(
    root: str, parks: DataFrame, table: FactTable, archive: str
) -> DataFrame:
    """List every file with its `location`, park, last synced state (`seen`), `change` and whether it is `due`."""
    spark = table.spark
    ledger = table.ledger("synced", LEDGER_SCHEMAS["synced"])
    entries_df = (
        empty_frame(spark, LEDGER_SCHEMAS["synced"])
        if ledger is None
        else ledger.filter(col("archive") == archive)
    )
    last_state_df = entries_df.groupBy("file_path").agg(
        F.max(struct("visit", "size_bytes", "last_line", "status")).alias("seen")
    )
    listing_df = list_files(spark, root).withColumns(
        {"location": col("file_path"), "file_path": get_relative_path(spark, root)}
    )
    files = (
        route_files_to_parks(listing_df, parks)
        .join(last_state_df, "file_path", "left")
        .withColumn("change", expr(_CHANGE))
    )
    return files.selectExpr(
        "file_path", "location", "length", "park_id", "seen", "change", f"{_DUE} AS due"
    )


def _describe_due_files(files: DataFrame, whole_lines: bool) -> DataFrame:
    """Run `describe_files` on the due CSV files of known parks, keeping each file's previously loaded `last_line`."""
    candidates_df = files.filter(
        "due AND park_id IS NOT NULL AND endswith(file_path, '.csv')"
    ).selectExpr(
        "location AS file_path",
        "length",
        "file_path AS relative",
        "park_id",
        "ifnull(seen.last_line, 0) AS last_line",
    )
    contents_df = materialize(with_bytes(candidates_df), "changed-files")
    if whole_lines:
        complete_length_sql = (
            r"length(bytes) - octet_length(substring_index(string(bytes), '\n', -1))"
        )
        contents_df = contents_df.withColumn(
            "bytes", expr(f"substring(bytes, 1, {complete_length_sql})")
        )
    described_df = describe_files(
        contents_df.withColumns(
            {"file_path": col("relative"), "content": decode_utf8("bytes")}
        )
    )
    status = expr("if(bytes IS NULL, 'undelivered', status)")
    return described_df.withColumn("status", status).drop("relative", "length", "bytes")


def _filter_new_readings(lines: DataFrame, table: FactTable) -> dict[str, DataFrame]:
    """Drop incomplete lines, deduplicate, and exclude readings already in `table`. Return each step's output."""
    complete_df = drop_incomplete(lines, "ride_id", "timestamp_utc")
    deduped_df = keep_first(
        with_reading_key(complete_df), READING_KEY, ["timestamp_utc", *READ_ORDER]
    )
    unique_df = deduped_df.select(*lines.columns)
    return {
        "rows_complete": complete_df,
        "rows_unique": unique_df,
        "rows_loaded": materialize(table.missing(unique_df), "missing"),
    }


def _build_file_audit(
    files: DataFrame, opened_files: DataFrame, lines: DataFrame, readings: DataFrame
) -> DataFrame:
    totals_df = readings.groupBy("file_path").agg(
        count("*").alias("rows"), try_sum("wait_time").alias("waits")
    )
    progress_df = (
        lines.groupBy("file_path")
        .agg(F.max("line_no").alias("reached"))
        .join(totals_df, "file_path", "left")
    )
    audit_df = files.join(
        opened_files.select("file_path", "status"), "file_path", "left"
    ).join(progress_df, "file_path", "left")
    unopened_status_sql = "CASE WHEN NOT due THEN seen.status WHEN park_id IS NULL THEN 'unknown_park' ELSE 'not_csv' END"
    return audit_df.selectExpr(
        "file_path",
        "park_id",
        "length AS size_bytes",
        "change",
        "ifnull(rows, 0) AS rows_loaded",
        "ifnull(waits, 0) AS wait_sum",
        f"ifnull(status, {unopened_status_sql}) AS status",
        "due",
        "ifnull(seen.visit, 0) + 1 AS visit",
        "ifnull(reached, seen.last_line) AS last_line",
    )


def sync_poll_archive(
    root: str,
    parks: DataFrame,
    table: FactTable,
    archive: str | None = None,
    whole_lines: bool = False,
    missing_only: bool = False,
) -> Report:
    """Append the lines of the poll files under `root` that no earlier sync has loaded, without cleaning them.

    Each file is assigned to the first park mentioned in its name. Progress is tracked by line number, so a changed
    file resumes after its last loaded line, and a rewrite that keeps the file size is not detected. If files are
    synced while they are being written, set `whole_lines` to defer the last line until it ends with a line feed.

    If the directory contains duplicate files, or backs up data that a collector has mostly stored already, set
    `missing_only`. A line is then loaded only if it has a ride and a timestamp, and its key (park, ride, UTC second)
    is not in the table. Among duplicates the earliest is kept, with ties broken by path and line number.

    Files are tracked by their path relative to `root`, under the name `archive`. It defaults to `root`; set it
    explicitly so that the directory can be moved.

    The report's `files` lists every file with its `park_id`, `size_bytes`, `change` (one of `CHANGES`), the
    `rows_loaded` by this sync, their `wait_sum` and its `status`. The status is `ok` or a skip reason: `unknown_park`,
    one of `SKIP_REASONS`, or `undelivered` after a file system error. `skipped_files` lists only the skipped files.
    `line_counts` has `rows_read` and `rows_loaded` for each file with new lines and, with `missing_only`, the
    intermediate counts `rows_complete` and `rows_unique`.
    """
    archive = archive or folders.qualify_path(table.spark, root)
    files = materialize(
        _detect_file_changes(root, parks, table, archive), "archive-files"
    )
    opened_files = _describe_due_files(files, whole_lines)
    new_lines_df = parse_described_files(opened_files, _LINE).filter(
        "line_no > last_line"
    )
    lines = materialize(
        conform_schema(new_lines_df, parks, "collected_at", "file_path", "line_no"),
        "new-lines",
    )
    step_outputs = (
        _filter_new_readings(lines, table) if missing_only else {"rows_loaded": lines}
    )
    readings = step_outputs["rows_loaded"]
    audit_df = materialize(
        _build_file_audit(files, opened_files, lines, readings), "file-account"
    )
    metrics = audit_df.selectExpr(
        *[f"count_if(change = '{change}') AS files_{change}" for change in CHANGES],
        "count_if(due) AS files_examined",
        "count_if(status != 'ok') AS files_skipped",
        "ifnull(sum(rows_loaded), 0) AS rows_appended",
    ).first()
    if metrics["files_examined"]:
        entries_df = (
            audit_df.filter("due")
            .withColumn("archive", lit(archive))
            .select(*LEDGER_SCHEMAS["synced"].names)
        )
        table.append(readings, generate_load_name("sync"), {"synced": entries_df})
    table.merge_small_loads()
    return report(
        "sync_poll_archive",
        metrics.asDict(),
        files=lambda: audit_df.drop("due", "visit", "last_line"),
        skipped_files=lambda: audit_df.filter("status != 'ok'").select(
            "file_path", "status"
        ),
        line_counts=lambda: build_load_audit(None, rows_read=lines, **step_outputs),
    )

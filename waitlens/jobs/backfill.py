"""Backfill gaps in the fact table from the archive of poll files.

Files are selected by name before parsing and loaded in batches. Each batch commits its rows and its file
paths atomically, so a backfill can be interrupted at any point and rerun with any batch size:
it resumes with the files that have not been loaded yet.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from waitlens.functions.clock import SECOND, floor_timestamp
from waitlens.functions.waits import derive_open_flag
from waitlens.operators.adapters import conform_schema
from waitlens.operators.aliases import alias_contains
from waitlens.operators.filters import filter_local_hours, filter_wait_range
from waitlens.operators.local_time import localize
from waitlens.operators.rides import enrich_land, filter_rides
from waitlens.operators.routing import (
    route_curated_files,
    route_uncurated_files,
    select_by_file_date,
    with_backfill_window,
)
from waitlens.reports import Report, log, report
from waitlens.rules import BACKFILL_HOURS, DEFAULT_BACKFILL_WINDOW
from waitlens.schemas import POLL_LINE, select_fields
from waitlens.scratch import materialize
from waitlens.sources.facts import LEDGER_SCHEMAS, FactTable
from waitlens.sources.loads import generate_load_name
from waitlens.sources.loose_csv import (
    describe_files,
    parse_described_files,
    skipped_files,
)
from waitlens.sources.tables import Dimensions

FILES_PER_BATCH = 100_000

_POLL_LINE_SCHEMA = select_fields(
    POLL_LINE, "id", "name", "is_open", "wait_time", "collected_at", "land"
)


def backfill_curated(
    files: DataFrame,
    dimensions: Dimensions,
    table: FactTable,
    start: date,
    end: date,
    files_per_batch: int = FILES_PER_BATCH,
) -> Report:
    """Clean and append the curated parks' files dated `start` to `end`.

    The calendar is rarely up to date for a recent gap, so fixed opening hours are used instead.
    """

    def clean_lines(lines: DataFrame) -> DataFrame:
        filtered_df = filter_wait_range(
            filter_rides(lines, dimensions.rides, "id"), low=None
        )
        in_hours_df = filter_local_hours(
            localize(filtered_df, dimensions.parks, "collected_at"), BACKFILL_HOURS
        )
        valid_df = materialize(
            in_hours_df.select("park_id", *_POLL_LINE_SCHEMA.names), "kept-lines"
        )
        enriched_df = enrich_land(
            alias_contains(valid_df, dimensions.aliases, "name"), dimensions.rides, "id"
        )
        updates = {
            "is_open": derive_open_flag("zero_closes"),
            "collected_at": floor_timestamp("collected_at", SECOND),
        }
        return conform_schema(
            enriched_df.withColumns(updates), dimensions.parks, "collected_at"
        )

    routed_df = route_curated_files(files, dimensions.parks, dimensions.rides)
    return _run_backfill(
        "backfill_curated",
        _with_in_window_flag(routed_df, start, end),
        clean_lines,
        table,
        files_per_batch,
    )


def backfill_parks(
    files: DataFrame,
    dimensions: Dimensions,
    table: FactTable,
    start: date,
    end: date,
    files_per_batch: int = FILES_PER_BATCH,
) -> Report:
    """Append the uncurated parks' files dated `start` to `end` without cleaning, as they have no ride list."""
    routed_df = _with_in_window_flag(
        route_uncurated_files(files, dimensions.parks, dimensions.rides), start, end
    )
    return _run_backfill(
        "backfill_parks",
        routed_df,
        _make_raw_converter(dimensions),
        table,
        files_per_batch,
    )


def resume_backfill(
    files: DataFrame,
    dimensions: Dimensions,
    table: FactTable,
    default_window: tuple[date, date] = DEFAULT_BACKFILL_WINDOW,
    files_per_batch: int = FILES_PER_BATCH,
) -> Report:
    """Backfill like `backfill_parks`, but use each park's own backfill window as the date range."""
    routed_df = route_uncurated_files(files, dimensions.parks, dimensions.rides)
    windowed_df = with_backfill_window(routed_df, dimensions.parks, default_window)
    return _run_backfill(
        "resume_backfill",
        windowed_df,
        _make_raw_converter(dimensions),
        table,
        files_per_batch,
    )


def _with_in_window_flag(routed_df: DataFrame, start: date, end: date) -> DataFrame:
    return routed_df.withColumn("in_window", col("file_date").between(start, end))


def _make_raw_converter(dimensions: Dimensions) -> Callable[[DataFrame], DataFrame]:
    return lambda lines: conform_schema(lines, dimensions.parks, "collected_at")


def split_date_batches(
    files_per_day: Mapping[date, int], files_per_batch: int
) -> Iterator[tuple[date, date]]:
    """Yield consecutive date ranges, ending each once it contains at least `files_per_batch` files."""
    days, batch_size = [], 0
    for day, file_count in sorted(files_per_day.items()):
        days.append(day)
        batch_size += file_count
        if batch_size >= files_per_batch:
            yield days[0], day
            days, batch_size = [], 0
    if days:
        yield days[0], days[-1]


def _run_backfill(
    job_name: str,
    routed_df: DataFrame,
    to_observations: Callable[[DataFrame], DataFrame],
    table: FactTable,
    files_per_batch: int,
) -> Report:
    loaded_df = table.ledger("files", LEDGER_SCHEMAS["files"])
    pending_df = (
        routed_df
        if loaded_df is None
        else routed_df.join(loaded_df, "file_path", "left_anti")
    )
    # Batch by date range, because scans can prune by date and the window bounds the number of batches.
    files_per_day = dict(
        pending_df.filter("in_window OR file_date IS NULL")
        .groupBy("file_date")
        .count()
        .collect()
    )
    totals = Counter(
        files_undated=files_per_day.pop(None, 0),
        files_loaded=0,
        files_skipped=0,
        rows_appended=0,
    )
    date_ranges = list(split_date_batches(files_per_day, files_per_batch))
    batches = []
    staged_df = _stage_valid_files(pending_df.filter("in_window"), date_ranges)
    for batch_index, (start, end) in enumerate(date_ranges):
        batch_df = staged_df.filter(col("batch") == batch_index).drop("batch")
        try:
            files_loaded, rows_appended = _load_batch(
                batch_df, to_observations, table, generate_load_name(job_name)
            )
        except Exception:
            log.error(
                "%s: the batch %s to %s failed and was not stored; earlier batches were",
                job_name,
                start,
                end,
            )
            raise
        file_count = sum(
            count for day, count in files_per_day.items() if start <= day <= end
        )
        counts = {
            "files_loaded": files_loaded,
            "files_skipped": file_count - files_loaded,
            "rows_appended": rows_appended,
        }
        log.info("%s: batch %s to %s: %s", job_name, start, end, counts)
        batches.append({"first_date": start, "last_date": end, **counts})
        totals.update(counts)
    return report(
        job_name,
        {**totals, "batches": batches},
        skipped_files=lambda: skipped_files(routed_df.filter("in_window")),
        undated_files=lambda: routed_df.filter("file_date IS NULL").select(
            "file_path", "park_id"
        ),
    )


def _stage_valid_files(
    pending_df: DataFrame, date_ranges: Sequence[tuple[date, date]]
) -> DataFrame:
    """Describe the files and materialize the valid ones, partitioned by `batch`, so the archive is read only once."""
    if not date_ranges:
        return pending_df.limit(0)
    in_range_df = select_by_file_date(pending_df, date_ranges[0][0], date_ranges[-1][1])
    batch_index = size(
        F.filter(
            lit([end for _, end in date_ranges]), lambda end: end < col("file_date")
        )
    )
    valid_df = describe_files(
        in_range_df.select("file_path", "content", "park_id", "file_date")
    ).filter("status = 'ok'")
    return materialize(
        valid_df.withColumn("batch", batch_index).drop("file_date"),
        "chosen-files",
        split_by="batch",
    )


def _load_batch(
    valid_df: DataFrame,
    to_observations: Callable[[DataFrame], DataFrame],
    table: FactTable,
    load_name: str,
) -> tuple[int, int]:
    """Load a batch of valid files and return the number of files loaded and rows appended.

    Skipped files are not recorded in the ledger, so they are retried once they are repaired.
    """
    file_count = valid_df.count()
    if not file_count:
        return 0, 0
    ledgers = {"files": valid_df.select("file_path").distinct()}
    return file_count, table.append(
        to_observations(parse_described_files(valid_df, _POLL_LINE_SCHEMA)),
        load_name,
        ledgers,
    )

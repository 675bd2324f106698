"""Command-line interface with one subcommand per job. Jobs take directory paths and print a one-line JSON report."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waitlens.analytics.heatmaps import day_readings
from waitlens.jobs import (
    backfill,
    compact,
    consolidate,
    curate,
    reprocess,
    rollups,
    serve,
)
from waitlens.jobs.clean import clean_monthly
from waitlens.jobs.crowd_calendar import percentile_crowd_calendar
from waitlens.jobs.load import load_incremental
from waitlens.jobs.merge import merge_in_place, merge_loads
from waitlens.jobs.publish import publish_dashboard
from waitlens.jobs.rebuild import rebuild_history
from waitlens.jobs.recover import recover_with_learned_ids
from waitlens.jobs.sync import sync_poll_archive
from waitlens.jobs.unify import Sources, unify_sources
from waitlens.jobs.validate import validate_curated_rows
from waitlens.operators.filters import filter_today
from waitlens.operators.local_time import localize_observations, with_fixed_offset
from waitlens.plans.catalog import PLANS
from waitlens.reports import Report, log
from waitlens.scratch import scratch_scope
from waitlens.session import build_session
from waitlens.sources import exports
from waitlens.sources.curated import read_monthly, read_yearly
from waitlens.sources.facts import FactTable
from waitlens.sources.jsonl import write_jsonl
from waitlens.sources.loose_csv import CsvScanResult, with_input_file_stats
from waitlens.sources.tables import (
    Dimensions,
    TableReader,
    read_parquet,
    stream_parquet,
)
from waitlens.sources.text_files import scan_text_files, stream_text_files
from waitlens.streaming import changes, ingest, views, watermarked
from waitlens.streaming.runner import Run

Handler = Callable[[SparkSession, Namespace], Report | StreamingQuery | None]

_TABLE_KINDS = {
    "facts": FactTable,
    "rollup": rollups.rollup_table,
    "polls": ingest.minute_poll_table,
    "board": views.board_table,
    "days": views.daily_average_table,
    "buckets": views.bucket_table,
    "states": changes.state_table,
    "changes": changes.change_table,
}

_OPTIONS = {
    "tables": {
        "help": "folder of Parquet tables; jobs read the parks, rides, aliases and calendar there"
    },
    "calendar": {"help": "CSV operating calendar to use instead of the table"},
    "utc-offset": {
        "type": int,
        "help": "fixed hours from UTC to use instead of the parks' time zones",
    },
    "polls": {"help": "tree of daily poll CSV files"},
    "backup": {"help": "Parquet folder of backed-up polls"},
    "legacy": {"help": "tree of old chart downloads, <slug>/*.csv"},
    "dumps": {"help": "tree of recovered feed dumps, <slug>/*.csv"},
    "exports": {"help": "tree of recovered monthly exports, <slug>/*.csv"},
    "snapshots": {"help": "Parquet folder of live-feed responses"},
    "readings": {"help": "Parquet folder of newly arrived observations"},
    "landing": {"help": "folder in which the stream's Parquet input arrives"},
    "curated": {"help": "curated CSV in the layout given by --layout"},
    "layout": {
        "choices": ("edited", "monthly", "yearly", "park-files"),
        "default": "edited",
        "help": "a <slug>/YYYY/MM.csv tree (default), a monthly or yearly store, or loose files of --park-id",
    },
    "store": {"help": "curated store to write"},
    "table": {"help": "folder of the fact table"},
    "history": {
        "help": "Parquet observations that the fact table starts from; needed once"
    },
    "rollup": {"help": "folder of the quarter-hour sums"},
    "output": {"help": "folder to write"},
    "compression": {
        "choices": ("gzip", "none"),
        "default": "gzip",
        "help": "gzip (default) or plain files",
    },
    "report": {
        "help": "new folder for the report's detail tables, such as the skipped files"
    },
    "checkpoint": {"help": "shared folder in which the stream remembers its progress"},
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
    "start": {"type": date.fromisoformat, "help": "first file date"},
    "end": {"type": date.fromisoformat, "help": "last file date"},
    "date": {"type": date.fromisoformat, "help": "one local date"},
    "year": {"type": int, "help": "one calendar year"},
    "width": {"type": int, "help": "minutes in a heatmap bucket"},
    "view": {
        "choices": ("day", "profile", "calendar"),
        "default": "day",
        "help": "one day's curve and heatmap (default), the hourly profile, or the daily averages",
    },
    "kind": {
        "choices": tuple(_TABLE_KINDS),
        "default": "facts",
        "help": "what the stored table holds",
    },
    "today": {"action": "store_true", "help": "the date that it is now in each park"},
    "years": {"type": int, "nargs": "+", "help": "years to consolidate"},
    "park-id": {"type": int, "help": "one park"},
    "files-per-batch": {
        "type": int,
        "default": backfill.FILES_PER_BATCH,
        "help": "size of a batch",
    },
    "run": {"help": "name of this run or delivery; repeat it to resume"},
    "archive": {
        "help": "name under which the folder's files are remembered, so that it can be moved"
    },
    "whole-lines": {
        "action": "store_true",
        "help": "leave a last line without a line feed for a later sync",
    },
    "missing-only": {
        "action": "store_true",
        "help": "load only lines whose park, ride and second aren't stored",
    },
    "lateness": {
        "type": float,
        "help": "hours that a row may lie behind the newest one before it is set aside",
    },
    "strict": {"action": "store_true", "help": "fail on a bad date or time"},
    "name": {
        "choices": sorted(PLANS),
        "metavar": "NAME",
        "help": f"one of {', '.join(sorted(PLANS))}",
    },
}
_DIMENSION_OPTIONS = "calendar utc-offset"
_COMMANDS: dict[str, tuple[Handler, list[str], list[str]]] = {}


def _command(
    name: str, required: str, optional: str = ""
) -> Callable[[Handler], Handler]:
    """Register a subcommand with its space-separated options. The handler's docstring is used as its help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, required.split(), optional.split())
        return handler

    return register


def _load_dimensions(spark: SparkSession, args: Namespace) -> Dimensions:
    dimensions = TableReader(spark, args.tables).dimensions()
    if args.calendar:
        dimensions = replace(
            dimensions, calendar=exports.scan_operating_calendar(spark, args.calendar)
        )
    if args.utc_offset is not None:
        dimensions = replace(
            dimensions, parks=with_fixed_offset(dimensions.parks, args.utc_offset)
        )
    return dimensions


def _open_fact_table(spark: SparkSession, args: Namespace) -> FactTable:
    table = FactTable(spark, args.table)
    return table.start_from(args.history) if args.history else table


def _load_sources(
    spark: SparkSession, args: Namespace, parks: DataFrame
) -> tuple[Sources, list[CsvScanResult]]:
    recovered_sources = {
        "legacy_export": (exports.scan_legacy_export, args.legacy),
        "api_dump": (exports.scan_api_dump, args.dumps),
        "split_export": (exports.scan_split_export, args.exports),
    }
    scans = {
        name: scan_fn(spark, root, parks)
        for name, (scan_fn, root) in recovered_sources.items()
        if root
    }
    source_dfs = {
        name: exports.rows_of_known_parks(scan) for name, scan in scans.items()
    }
    return Sources(scan_text_files(spark, args.polls), **source_dfs), list(
        scans.values()
    )


def _scan_curated_files(spark: SparkSession, args: Namespace) -> CsvScanResult:
    return exports.scan_curated_waits(
        spark, args.curated, TableReader(spark, args.tables)["parks"]
    )


def _load_curated(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, list[CsvScanResult]]:
    """Return the curated rows and their CSV scan results. The list is empty when reading from a store."""
    if args.layout in ("monthly", "yearly"):
        return (read_monthly if args.layout == "monthly" else read_yearly)(
            spark, args.curated
        ), []
    if args.layout == "edited":
        scan = _scan_curated_files(spark, args)
    elif args.park_id is None:
        raise SystemExit("--layout park-files needs --park-id")
    else:
        scan = exports.scan_yearly_files(spark, args.curated, args.park_id)
    return exports.rows_of_known_parks(scan), [scan]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


@_command("query", "name tables", "park-id date width year rollup output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and preview it or write it as Parquet."""
    plan = PLANS[args.name]
    options = {
        "park_id": args.park_id,
        "day": args.date,
        "width": args.width,
        "year": args.year,
        "rollup": args.rollup,
    }
    plan_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := plan_kwargs.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.name} doesn't take {', '.join(sorted(unsupported))}")
    _write_or_show(plan(spark, args.tables, **plan_kwargs), args.output)


@_command("serve", "tables table park-id", "view date width history output")
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Serve a dashboard view for one park from the fact table; the date defaults to the park's latest."""
    view_args = (
        _open_fact_table(spark, args),
        _load_dimensions(spark, args),
        args.park_id,
    )
    if args.view == "day":
        view_df = serve.park_day_charts(*view_args, args.date, args.width or 60)
    else:
        view_df = (
            serve.park_profile if args.view == "profile" else serve.park_calendar
        )(*view_args)
    _write_or_show(view_df, args.output)


@_command("day", "tables table", "history park-id date today output utc-offset")
def _fetch_day(spark: SparkSession, args: Namespace) -> None:
    """Fetch one local day's readings from the fact table; the date defaults to each park's latest."""
    table = _open_fact_table(spark, args)
    has_date_filter = args.date or args.today
    observations = (
        table.scan(args.park_id, args.date)
        if has_date_filter
        else serve.read_recent_readings(table, args.park_id)
    )
    readings = localize_observations(observations, _load_dimensions(spark, args).parks)
    _write_or_show(
        day_readings(filter_today(readings) if args.today else readings, day=args.date),
        args.output,
    )


@_command("today", "tables table", "history park-id output utc-offset")
def _show_today(spark: SparkSession, args: Namespace) -> None:
    """Compute the per-minute wait curve for each park's latest local day, without scanning its history."""
    _write_or_show(
        serve.today_curve(
            _open_fact_table(spark, args),
            _load_dimensions(spark, args).parks,
            args.park_id,
        ),
        args.output,
    )


@_command("read-polls", "polls", "output")
def _read_polls(spark: SparkSession, args: Namespace) -> None:
    """Read a directory tree of poll files as one typed table, without cleaning it."""
    _write_or_show(exports.scan_poll_files(spark, args.polls), args.output)


@_command("read-curated", "tables curated", "output report")
def _read_curated(spark: SparkSession, args: Namespace) -> Report:
    """Read a directory tree of hand-edited monthly files as one table, and report input file statistics."""
    scan = _scan_curated_files(spark, args)
    _write_or_show(
        exports.with_typed_ids_and_lineage(scan.rows, args.curated), args.output
    )
    return with_input_file_stats(Report("read_curated_tree", {}), scan)


@_command("clean", "tables polls store", f"report {_DIMENSION_OPTIONS}")
def _clean(spark: SparkSession, args: Namespace) -> Report:
    """Clean poll files into a monthly curated store."""
    return clean_monthly(
        scan_text_files(spark, args.polls), _load_dimensions(spark, args), args.store
    )


@_command(
    "unify", "tables polls store", f"legacy dumps exports report {_DIMENSION_OPTIONS}"
)
def _unify(spark: SparkSession, args: Namespace) -> Report:
    """Merge poll files and recovered sources into a monthly curated store."""
    dimensions = _load_dimensions(spark, args)
    sources, scans = _load_sources(spark, args, dimensions.parks)
    return with_input_file_stats(unify_sources(sources, dimensions, args.store), *scans)


@_command("recover-ids", "tables dumps exports", "output report")
def _recover_ids(spark: SparkSession, args: Namespace) -> Report:
    """Recover ride ids for the monthly exports from the feed dumps."""
    dimensions = _load_dimensions(spark, args)
    dump_scan = exports.scan_api_dump(spark, args.dumps, dimensions.parks)
    export_scan = exports.scan_split_export(spark, args.exports, dimensions.parks)
    recovered_df, report = recover_with_learned_ids(
        *map(exports.rows_of_known_parks, (dump_scan, export_scan)), dimensions.aliases
    )
    _write_or_show(recovered_df, args.output)
    return with_input_file_stats(report, dump_scan, export_scan)


@_command("replace-months", "tables backup store", "report utc-offset")
def _replace_months(spark: SparkSession, args: Namespace) -> Report:
    """Replace the months of a curated store that a poll backup covers."""
    dimensions = _load_dimensions(spark, args)
    polls = read_parquet(spark, args.backup, "raw_polls")
    return reprocess.replace_months(
        reprocess.reprocess_polls(polls, dimensions.parks, dimensions.rides), args.store
    )


@_command("validate", "tables curated output", "strict report")
def _validate(spark: SparkSession, args: Namespace) -> Report:
    """Validate hand-edited monthly files and quarantine invalid rows."""
    scan = _scan_curated_files(spark, args)
    _, report = validate_curated_rows(
        exports.rows_of_known_parks(scan), args.output, args.strict
    )
    return with_input_file_stats(report, scan)


@_command("crowd-calendar", "tables curated", "output report")
def _crowd_calendar(spark: SparkSession, args: Namespace) -> Report:
    """Score each day in the hand-edited monthly files against its park's percentiles."""
    scan = _scan_curated_files(spark, args)
    scored_df, report = percentile_crowd_calendar(
        exports.rows_of_known_parks(scan), scan.files
    )
    _write_or_show(scored_df, args.output)
    return with_input_file_stats(report, scan)


@_command("consolidate", "tables curated store years", "layout report")
def _consolidate(spark: SparkSession, args: Namespace) -> Report:
    """Compact monthly files, or a monthly store, into yearly datasets."""
    if args.layout not in ("edited", "monthly"):
        raise SystemExit("consolidate takes --layout edited or monthly")
    curated_df, scans = _load_curated(spark, args)
    monthly_df = (
        consolidate.filter_monthly_files(curated_df)
        if args.layout == "edited"
        else curated_df
    )
    return with_input_file_stats(
        consolidate.consolidate_years(monthly_df, args.store, args.years), *scans
    )


@_command("load", "tables curated table", "layout park-id history utc-offset report")
def _load(spark: SparkSession, args: Namespace) -> Report:
    """Append curated readings that are not yet in the fact table."""
    curated_df, scans = _load_curated(spark, args)
    return with_input_file_stats(
        load_incremental(
            curated_df, _load_dimensions(spark, args), _open_fact_table(spark, args)
        ),
        *scans,
    )


@_command(
    "rebuild",
    "tables polls output table years run",
    f"legacy dumps exports history report {_DIMENSION_OPTIONS}",
)
def _rebuild(spark: SparkSession, args: Namespace) -> Report:
    """Run unify, consolidate and load as one resumable pipeline."""
    dimensions = _load_dimensions(spark, args)
    sources, scans = _load_sources(spark, args, dimensions.parks)
    report = rebuild_history(
        sources,
        dimensions,
        args.output,
        _open_fact_table(spark, args),
        args.years,
        args.run,
    )
    return with_input_file_stats(report, *scans)


def _load_backfill_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Dimensions, FactTable]:
    return (
        scan_text_files(spark, args.polls),
        _load_dimensions(spark, args),
        _open_fact_table(spark, args),
    )


@_command(
    "backfill-curated", "tables polls table start end", "files-per-batch history report"
)
def _backfill_curated(spark: SparkSession, args: Namespace) -> Report:
    """Clean and append a date range of the curated parks' poll files."""
    return backfill.backfill_curated(
        *_load_backfill_inputs(spark, args), args.start, args.end, args.files_per_batch
    )


@_command(
    "backfill-parks", "tables polls table start end", "files-per-batch history report"
)
def _backfill_parks(spark: SparkSession, args: Namespace) -> Report:
    """Append a date range of the uncurated parks' poll files."""
    return backfill.backfill_parks(
        *_load_backfill_inputs(spark, args), args.start, args.end, args.files_per_batch
    )


@_command("resume-backfill", "tables polls table", "files-per-batch history report")
def _resume_backfill(spark: SparkSession, args: Namespace) -> Report:
    """Append each uncurated park's poll files within its own backfill window."""
    return backfill.resume_backfill(
        *_load_backfill_inputs(spark, args), files_per_batch=args.files_per_batch
    )


@_command(
    "sync", "tables polls table", "archive whole-lines missing-only history report"
)
def _sync(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally append poll file lines that no earlier sync has loaded."""
    parks = _load_dimensions(spark, args).parks
    table = _open_fact_table(spark, args)
    return sync_poll_archive(
        args.polls, parks, table, args.archive, args.whole_lines, args.missing_only
    )


@_command("compact", "table output", "history")
def _compact(spark: SparkSession, args: Namespace) -> Report:
    """Rewrite the fact table without duplicates."""
    return compact.compact_observations(
        _open_fact_table(spark, args), compact.CompactionResult.at(spark, args.output)
    )


@_command("merge", "table", "output kind")
def _merge(spark: SparkSession, args: Namespace) -> Report:
    """Merge a stored table's small loads in place, or rewrite all its loads as one in --output."""
    table = _TABLE_KINDS[args.kind](spark, args.table)
    return merge_loads(table, args.output) if args.output else merge_in_place(table)


@_command("filter-keys", "table", "history")
def _enable_key_filters(spark: SparkSession, args: Namespace) -> None:
    """Enable Bloom filters on the fact table's keys, so loads of new readings can skip scanning stored data."""
    _open_fact_table(spark, args).keep_key_filters()


@_command("curate", "tables table output", f"history {_DIMENSION_OPTIONS}")
def _curate(spark: SparkSession, args: Namespace) -> Report:
    """Rewrite the fact table with the cleaning rules applied to every park."""
    output = curate.CurationResult.at(spark, args.output)
    return curate.curate_all_parks(
        _open_fact_table(spark, args).read(), _load_dimensions(spark, args), output
    )


@_command("export", "table output", "history compression")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the fact table as JSON Lines."""
    write_jsonl(_open_fact_table(spark, args).read(), args.output, args.compression)


@_command("publish", "tables table snapshots output", "rollup history report")
def _publish(spark: SparkSession, args: Namespace) -> Report:
    """Compute and publish the dashboard's views."""
    snapshots = read_parquet(spark, args.snapshots, "live_snapshots")
    rollup = rollups.rollup_table(spark, args.rollup).read() if args.rollup else None
    return publish_dashboard(
        _open_fact_table(spark, args).read(),
        snapshots,
        _load_dimensions(spark, args),
        args.output,
        rollup,
    )


@_command("refresh-rollups", "tables readings rollup run")
def _refresh_rollups(spark: SparkSession, args: Namespace) -> Report:
    """Update the quarter-hour rollup with a batch of new readings."""
    new_readings = read_parquet(spark, args.readings, "observations")
    table = rollups.rollup_table(spark, args.rollup)
    return rollups.refresh_rollups(
        new_readings, _load_dimensions(spark, args).parks, table, args.run
    )


def _read_landing_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return stream_parquet(spark, args.landing, table_name, args.files_per_batch)


def _build_run_config(args: Namespace) -> Run:
    return Run(args.checkpoint, args.every)


@_command(
    "stream-snapshots",
    "tables landing table checkpoint",
    "output history every files-per-batch",
)
def _stream_snapshots(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest incoming feed responses into the fact table, with a CSV backup in --output."""
    snapshots = _read_landing_stream(spark, args, "live_snapshots")
    parks = _load_dimensions(spark, args).parks
    return ingest.collect_snapshots(
        snapshots,
        parks,
        _open_fact_table(spark, args),
        args.output,
        _build_run_config(args),
    )


@_command(
    "stream-poll-files",
    "tables polls table checkpoint",
    "history every files-per-batch",
)
def _stream_poll_files(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Merge incoming poll files into the fact table."""
    files = stream_text_files(spark, args.polls, args.files_per_batch)
    return ingest.merge_poll_files(
        files,
        _load_dimensions(spark, args).parks,
        _open_fact_table(spark, args),
        _build_run_config(args),
    )


@_command("stream-dedupe", "landing output checkpoint", "every files-per-batch")
def _stream_dedupe(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate polls by ride and minute, keeping the first to arrive."""
    table = ingest.minute_poll_table(spark, args.output)
    return ingest.dedupe_polls(
        _read_landing_stream(spark, args, "raw_polls"), table, _build_run_config(args)
    )


@_command(
    "stream-clean",
    "tables landing output checkpoint",
    f"every files-per-batch {_DIMENSION_OPTIONS}",
)
def _stream_clean(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Clean polls as they arrive."""
    polls = _read_landing_stream(spark, args, "raw_polls")
    return ingest.clean_poll_stream(
        polls, _load_dimensions(spark, args), args.output, _build_run_config(args)
    )


@_command("stream-board", "tables landing output checkpoint", "every files-per-batch")
def _stream_board(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update every park's live board."""
    snapshots = _read_landing_stream(spark, args, "live_snapshots")
    table = views.board_table(spark, args.output)
    return views.maintain_live_board(
        snapshots, _load_dimensions(spark, args).rides, table, _build_run_config(args)
    )


@_command("stream-days", "tables landing output checkpoint", "every files-per-batch")
def _stream_days(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the daily mean waits."""
    readings = _read_landing_stream(spark, args, "observations")
    table = views.daily_average_table(spark, args.output)
    return views.maintain_daily_average(
        readings, _load_dimensions(spark, args).parks, table, _build_run_config(args)
    )


@_command("stream-buckets", "tables landing output checkpoint", "every files-per-batch")
def _stream_buckets(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the heatmap's quarter-hour sums."""
    readings = _read_landing_stream(spark, args, "observations")
    table = views.bucket_table(spark, args.output)
    dimensions = _load_dimensions(spark, args)
    return views.maintain_buckets(
        readings, dimensions.parks, dimensions.aliases, table, _build_run_config(args)
    )


@_command("stream-changes", "landing output checkpoint", "every files-per-batch")
def _stream_changes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Log each time a ride stops or reopens."""
    status_log = changes.StatusLog.at(spark, args.output)
    return changes.track_status_changes(
        _read_landing_stream(spark, args, "raw_polls"),
        status_log,
        _build_run_config(args),
    )


@_command(
    "stream-recent-polls", "landing output checkpoint lateness", "every files-per-batch"
)
def _stream_recent_polls(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the first poll per ride and minute within the watermark, and route all others to a side output."""
    polls = _read_landing_stream(spark, args, "raw_polls")
    sink = watermarked.Target.for_polls(spark, args.output)
    return watermarked.dedupe_recent_polls(
        polls, sink, timedelta(hours=args.lateness), _build_run_config(args)
    )


@_command("backfill-late-polls", "output")
def _backfill_late_polls(spark: SparkSession, args: Namespace) -> Report:
    """Backfill missing ride-minutes from the late polls saved by stream-recent-polls."""
    return watermarked.backfill_late_polls(
        watermarked.Target.for_polls(spark, args.output)
    )


@_command(
    "stream-recent-buckets",
    "tables landing output checkpoint lateness",
    "every files-per-batch",
)
def _stream_recent_buckets(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update the heatmap's quarter-hour sums within the watermark, and route late readings to a side output."""
    readings = _read_landing_stream(spark, args, "observations")
    dimensions = _load_dimensions(spark, args)
    stream_args = (
        watermarked.Target.for_buckets(spark, args.output),
        timedelta(hours=args.lateness),
        _build_run_config(args),
    )
    return watermarked.maintain_recent_buckets(
        readings, dimensions.parks, dimensions.aliases, *stream_args
    )


@_command("backfill-late-buckets", "output")
def _backfill_late_buckets(spark: SparkSession, args: Namespace) -> Report:
    """Add the late readings saved by stream-recent-buckets to their quarter-hour sums."""
    return watermarked.backfill_late_buckets(
        watermarked.Target.for_buckets(spark, args.output)
    )


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. Options that a subcommand doesn't accept default to None."""
    parser = ArgumentParser(
        prog="waitlens", description="Jobs and queries over ride wait times."
    )
    parser.set_defaults(**{option.replace("-", "_"): None for option in _OPTIONS})
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, reusing the `spark` session if one is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        result = args.handler(spark, args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None:
            print(result.summary())
            if args.report:
                result.save_details(args.report)

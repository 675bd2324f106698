"""Merge the poll files and the recovered sources into a single curated history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from waitlens.functions.clock import MINUTE, SECOND, floor_to, whole
from waitlens.functions.waits import derive_open_flag
from waitlens.operators.adapters import (
    adapt_api_dump,
    adapt_legacy_export,
    adapt_split_export,
    to_curated_layout,
)
from waitlens.operators.aliases import alias_folded
from waitlens.operators.dedupe import READ_ORDER, keep_first, union_sources
from waitlens.operators.filters import drop_incomplete, filter_wait_range
from waitlens.operators.local_time import localize
from waitlens.operators.opening_hours import filter_operating_hours
from waitlens.operators.rides import assign_park_by_ride
from waitlens.operators.routing import find_files_matching_curated_parks
from waitlens.reports import Report, ObservedMetrics, report
from waitlens.schemas import ROW_LINEAGE, POLL_LINE, select_fields
from waitlens.scratch import materialize
from waitlens.sources.curated import write_monthly
from waitlens.sources.loose_csv import (
    describe_files,
    parse_described_files,
    skipped_files,
    observe_file_counts,
)
from waitlens.sources.tables import Dimensions

_MERGED_COLUMNS = [
    *ROW_LINEAGE.names,
    "id",
    "name",
    "wait_time",
    "local_date",
    "time_of_day",
]


@dataclass(frozen=True)
class Sources:
    """All sources of readings, highest priority first. The recovered sources are optional."""

    poll_files: DataFrame
    legacy_export: DataFrame | None = None
    api_dump: DataFrame | None = None
    split_export: DataFrame | None = None


def _filter_matching_polls(
    described_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the localized poll lines of listed rides whose park matches the file name."""
    lines_df = parse_described_files(
        described_df,
        select_fields(POLL_LINE, "id", "name", "wait_time", "last_updated_api"),
    )
    matched_df = assign_park_by_ride(lines_df, dimensions.rides).filter(
        "array_contains(named_parks, park_id)"
    )
    return localize(matched_df, dimensions.parks, "last_updated_api")


def adapt_recovered_sources(
    sources: Sources, dimensions: Dimensions
) -> dict[str, DataFrame]:
    """Run each available recovered source through its adapter. Return the results by name, highest priority first."""
    adapted = {}
    if sources.legacy_export is not None:
        adapted["legacy_export"] = adapt_legacy_export(
            sources.legacy_export, dimensions.rides
        )
    if sources.api_dump is not None:
        adapted["api_dump"] = adapt_api_dump(
            sources.api_dump, dimensions.aliases, dimensions.parks
        )
    if sources.split_export is not None:
        adapted["split_export"] = adapt_split_export(
            sources.split_export, dimensions.aliases, dimensions.rides
        )
    return adapted


def deduplicate_by_local_minute(*sources: DataFrame) -> DataFrame:
    """Keep the first reading per ride and local minute, by source priority then read order, truncated to seconds."""
    merged_df = union_sources(
        *[source.selectExpr(*_MERGED_COLUMNS) for source in sources]
    )
    keyed_df = drop_incomplete(
        merged_df, "id", "local_date", "time_of_day"
    ).withColumns(
        {
            "time_of_day": floor_to("time_of_day", SECOND),
            "minute": whole("time_of_day", MINUTE),
        }
    )
    return keep_first(
        keyed_df,
        ["park_id", "id", "local_date", "minute"],
        ["source_rank", *READ_ORDER],
    )


def unify_sources(sources: Sources, dimensions: Dimensions, store: str) -> Report:
    """Merge all sources into the monthly store, with normalized names and one reading per ride and minute.

    Deduplication runs before the validity filters. If the highest-priority source has an outlier, that minute is
    therefore left empty instead of falling back to a lower-priority source.
    """
    files_df = find_files_matching_curated_parks(
        sources.poll_files, dimensions.parks, dimensions.rides
    )
    observed_files = observe_file_counts(describe_files(files_df))
    recovered_sources = adapt_recovered_sources(sources, dimensions)
    deduped_df = deduplicate_by_local_minute(
        _filter_matching_polls(observed_files.rows, dimensions),
        *recovered_sources.values(),
    )
    observed_deduped = ObservedMetrics(
        deduped_df,
        ride_minutes=count("*"),
        duplicates_removed=expr("ifnull(sum(removed), 0)"),
    )
    in_hours_df = filter_operating_hours(
        filter_wait_range(observed_deduped.rows), dimensions.calendar
    )
    valid_df = materialize(
        in_hours_df.select(
            "park_id", "id", "name", "wait_time", "local_date", "time_of_day"
        ),
        "unified",
    )
    normalized_df = alias_folded(valid_df, dimensions.aliases, "name").withColumn(
        "is_open", derive_open_flag("from_wait")
    )
    observed_output = ObservedMetrics(
        to_curated_layout(normalized_df), rows_written=count("*")
    )
    write_monthly(observed_output.rows, store)
    metrics = (
        {"recovered_sources": list(recovered_sources)}
        | observed_files.result()
        | observed_deduped.result()
        | observed_output.result()
    )
    return report(
        "unify_sources", metrics, skipped_files=lambda: skipped_files(files_df)
    )

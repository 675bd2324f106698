"""Clean raw polls and write them to the monthly curated store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from waitlens.operators.adapters import to_curated_layout
from waitlens.operators.cleaning import clean_polls
from waitlens.operators.rides import assign_park_by_ride
from waitlens.reports import Report, ObservedMetrics, report
from waitlens.schemas import POLL_LINE, select_fields
from waitlens.sources.curated import write_monthly
from waitlens.sources.loose_csv import (
    describe_files,
    parse_described_files,
    skipped_files,
    observe_file_counts,
)
from waitlens.sources.tables import Dimensions


def clean_monthly(files: DataFrame, dimensions: Dimensions, store_path: str) -> Report:
    """Write the poll lines that have a listed ride, fall within opening hours and have a valid wait time.

    The park is derived from the ride ID, so misnamed files are handled correctly. Only the park-month partitions
    that receive rows are overwritten, so `files` must contain all polls for those months.
    """
    file_metrics = observe_file_counts(describe_files(files))
    lines_df = parse_described_files(
        file_metrics.rows,
        select_fields(
            POLL_LINE, "id", "name", "is_open", "wait_time", "last_updated_api"
        ),
    )
    cleaned_df = clean_polls(
        assign_park_by_ride(lines_df, dimensions.rides),
        dimensions.parks,
        dimensions.calendar,
    )
    output_metrics = ObservedMetrics(
        to_curated_layout(cleaned_df), rows_written=count("*")
    )
    write_monthly(output_metrics.rows, store_path)
    return report(
        "clean_monthly",
        file_metrics.result() | output_metrics.result(),
        skipped_files=lambda: skipped_files(files),
    )

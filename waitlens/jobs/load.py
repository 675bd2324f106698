"""Incrementally load the curated history into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull

from waitlens.operators.adapters import curated_to_observations
from waitlens.operators.dedupe import READING_KEY, get_loaded_keys, with_reading_key
from waitlens.operators.filters import drop_incomplete
from waitlens.quality.files import build_load_audit
from waitlens.reports import Report, ObservedMetrics, report
from waitlens.sources.facts import FactTable
from waitlens.sources.loads import generate_load_name
from waitlens.sources.tables import Dimensions


def load_incremental(
    curated: DataFrame,
    dimensions: Dimensions,
    table: FactTable,
    load_name: str | None = None,
    existing_df: DataFrame | None = None,
) -> Report:
    """Append the curated readings whose key (park, ride, UTC second) isn't in the table yet, as `load_name`.

    Rows with an invalid date or time are dropped and counted. The job is idempotent. If the input has a
    `file_path` column, the report's `rows_per_file` gives the rows read and appended for each file.
    For `existing_df`, see `FactTable.missing`.
    """
    load_name = load_name or generate_load_name("load_incremental")
    observations_df = curated_to_observations(
        curated, dimensions.parks, dimensions.rides
    )
    input_metrics = ObservedMetrics(
        observations_df,
        rows_read=count("*"),
        bad_date_or_time=count_if(isnull("timestamp_utc")),
    )
    rows_appended = table.append_missing(
        drop_incomplete(input_metrics.rows, "timestamp_utc"), load_name, existing_df
    )

    def count_rows_per_file() -> DataFrame:
        incoming_df = with_reading_key(
            curated_to_observations(
                curated, dimensions.parks, dimensions.rides, "file_path"
            )
        )
        appended_df = incoming_df.join(
            get_loaded_keys(table.read_loads(load_name)), READING_KEY, "left_semi"
        )
        return build_load_audit(None, rows_read=curated, rows_appended=appended_df)

    details = (
        {"rows_per_file": count_rows_per_file} if "file_path" in curated.columns else {}
    )
    return report(
        "load_incremental",
        {**input_metrics.result(), "rows_appended": rows_appended},
        **details,
    )

"""Apply the cleaning rules to the stored readings of every park."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, ifnull, lit

from waitlens.functions.waits import derive_open_flag
from waitlens.operators.aliases import alias_exact
from waitlens.operators.local_time import localize
from waitlens.operators.opening_hours import with_calendar_verdict
from waitlens.operators.rides import with_allowed_flag, with_park_flag
from waitlens.reports import Report, ObservedMetrics, report
from waitlens.rules import CHART_HOURS, MAX_WAIT, UNKNOWN_LAND
from waitlens.schemas import OBSERVATIONS, STRING, schema
from waitlens.scratch import materialize
from waitlens.sources.facts import FactTable
from waitlens.sources.loads import AppendOnlyTable
from waitlens.sources.tables import Dimensions

_REJECTION_REASON_SQL = f"""
    CASE WHEN park_id IS NULL OR ride_id IS NULL OR timestamp_utc IS NULL THEN 'incomplete_key'
         WHEN wait_time IS NULL OR wait_time NOT BETWEEN 0 AND {MAX_WAIT} THEN 'bad_wait'
         WHEN NOT allowed THEN 'unlisted_ride'
         WHEN has_calendar THEN calendar_verdict
         WHEN local_hour NOT BETWEEN {CHART_HOURS[0]} AND {CHART_HOURS[1]} THEN 'outside_hours' END
"""
_LOAD_NAME = "curation"


@dataclass(frozen=True)
class CurationResult:
    """Output tables of a curation: the cleaned fact table, and the unmodified rejected rows with a `reason`."""

    cleaned: FactTable
    rejected: AppendOnlyTable

    @classmethod
    def at(cls, spark: SparkSession, output_path: str) -> CurationResult:
        """Return the two tables under the `output_path` directory."""
        rejected = AppendOnlyTable(
            spark, f"{output_path}/rejected", schema(OBSERVATIONS, reason=STRING)
        )
        return cls(FactTable(spark, f"{output_path}/observations"), rejected)


def with_rejection_reason(observations: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Localize observations and add the first matching rejection `reason`, or null for valid rows.

    Parks without a ride list allow all rides, and parks without a calendar fall back to `CHART_HOURS`.
    """
    flagged_df = with_park_flag(
        with_allowed_flag(observations, dimensions.rides),
        dimensions.calendar,
        "has_calendar",
    )
    checked_df = with_calendar_verdict(
        localize(flagged_df, dimensions.parks), dimensions.calendar
    )
    return checked_df.withColumn("reason", expr(_REJECTION_REASON_SQL))


def curate_all_parks(
    observations: DataFrame, dimensions: Dimensions, output: CurationResult
) -> Report:
    """Split observations into cleaned and rejected rows, and reconcile their row counts with the input."""
    input_metrics = ObservedMetrics(observations, rows_read=count("*"))
    checked_df = with_rejection_reason(input_metrics.rows, dimensions)
    # Don't partition by reason: that requires sorting every row, which costs more than the two filters below.
    staged_df = materialize(
        checked_df.select(*OBSERVATIONS.names, "zone", "reason"), "assessed"
    )
    cleaned_df = alias_exact(
        staged_df.filter("reason IS NULL"), dimensions.aliases, "ride_name"
    ).withColumns(
        {
            "is_open": derive_open_flag("zero_closes"),
            "land": ifnull("land", lit(UNKNOWN_LAND)),
            "timezone": col("zone"),
        }
    )
    output.rejected.append(staged_df.filter("reason IS NOT NULL"), _LOAD_NAME)
    output.cleaned.append(cleaned_df, _LOAD_NAME, bulk=True)

    rejected_counts = dict(output.rejected.read().groupBy("reason").count().collect())
    metrics = {
        **input_metrics.result(),
        "rows_kept": output.cleaned.read().count(),
        "rejected": rejected_counts,
    }
    if metrics["rows_kept"] + sum(rejected_counts.values()) != metrics["rows_read"]:
        raise RuntimeError(
            f"the output doesn't account for this input; was it made from another? {metrics}"
        )
    return report("curate_all_parks", metrics)

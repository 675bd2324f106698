"""Validate hand-edited curated files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from waitlens.folders import Draft
from waitlens.functions.clock import make_local_time
from waitlens.functions.parsing import parse_time_of_day, parse_date, parse_integer
from waitlens.operators.frames import compute_once
from waitlens.reports import Report, ObservedMetrics, report
from waitlens.rules import MAX_WAIT

_VALIDATION_CHECKS = {
    "bad_id": "parsed_id IS NULL",
    "bad_date": "parsed_date IS NULL",
    "bad_time": "parsed_time IS NULL",
    "bad_wait": f"wait_time IS NULL OR wait_time NOT BETWEEN 0 AND {MAX_WAIT}",
}


class InvalidTimesError(ValueError):
    """Raised when strict validation finds rows with an invalid date or time."""


def with_validation_errors(curated_df: DataFrame) -> DataFrame:
    """Add the `ride_id` and `local_time` that a load would use, and a `problems` array of the row's failed checks."""
    parsed_df = compute_once(
        curated_df,
        parsed_id=parse_integer("id"),
        parsed_date=parse_date("data_local"),
        parsed_time=parse_time_of_day("hora_local"),
    )
    error_arrays_sql = ", ".join(
        f"if({condition}, array('{check}'), array())"
        for check, condition in _VALIDATION_CHECKS.items()
    )
    return parsed_df.select(
        *curated_df.columns,
        expr("ifnull(parsed_id, 0) AS ride_id"),
        make_local_time("parsed_date", "parsed_time").alias("local_time"),
        expr(f"concat({error_arrays_sql}) AS problems"),
    )


def validate_curated_rows(
    curated_df: DataFrame, quarantine_path: str, strict: bool = False
) -> tuple[DataFrame, Report]:
    """Apply `with_validation_errors`, and also write invalid rows with their raw values to a new `quarantine_path`.

    With `strict`, an invalid date or time raises `InvalidTimesError` after the quarantine is written for inspection.
    """
    validated_df = with_validation_errors(curated_df)
    error_counts = {
        check: expr(f"count_if(array_contains(problems, '{check}'))")
        for check in _VALIDATION_CHECKS
    }
    observed_invalid = ObservedMetrics(
        validated_df.filter("size(problems) > 0"),
        rows_quarantined=count("*"),
        **error_counts,
    )
    with Draft(curated_df.sparkSession, quarantine_path) as staging:
        observed_invalid.rows.write.parquet(staging.path)
        staging.publish()
    metrics = observed_invalid.result()
    if strict and (metrics["bad_date"] or metrics["bad_time"]):
        raise InvalidTimesError(
            f"{metrics['bad_date']} bad dates, {metrics['bad_time']} bad times; see {quarantine_path}"
        )
    return validated_df, report("validate_curated_rows", metrics)

"""Build a calendar of daily crowd scores from the curated history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waitlens.analytics.crowds import crowd_score, curated_daily_waits
from waitlens.quality.files import build_load_audit
from waitlens.reports import Report, report


def percentile_crowd_calendar(
    curated: DataFrame, files: DataFrame | None = None
) -> tuple[DataFrame, Report]:
    """Score each curated day against its park's percentiles, and return the scores with a source file report.

    Pass the `files` that `curated` was parsed from to also report files that produced no rows.
    """
    audit_df = build_load_audit(files, rows=curated)
    totals_df = audit_df.selectExpr(
        "count(*) AS files_found",
        "count_if(rows = 0) AS files_skipped",
        "ifnull(sum(rows), 0) AS rows_read",
    )
    job_report = report(
        "percentile_crowd_calendar",
        totals_df.first().asDict(),
        rows_per_file=lambda: audit_df,
    )
    return crowd_score(curated_daily_waits(curated)), job_report

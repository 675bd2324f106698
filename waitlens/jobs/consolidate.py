"""Consolidate monthly curated files into one sorted dataset per park and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, regexp_extract

from waitlens.operators.adapters import with_curated_date
from waitlens.operators.dedupe import READ_ORDER
from waitlens.operators.frames import compute_once
from waitlens.reports import Report, ObservedMetrics, report
from waitlens.schemas import YEARLY_LINE
from waitlens.sources.curated import YEAR_PARTITION_SCHEMA, read_yearly, write_csv


def filter_monthly_files(curated: DataFrame) -> DataFrame:
    """Keep only rows from files matching `YYYY/MM.csv`, and add the `year` from the directory name."""
    year = regexp_extract(
        "file_path", r"/(\d{4})/(?:0[1-9]|1[0-2])\.csv\z", 1
    ).try_cast("int")
    return compute_once(curated, year=year).filter("year IS NOT NULL")


def consolidate_years(
    monthly: DataFrame, store_path: str, years: Sequence[int]
) -> Report:
    """Overwrite the yearly datasets for `years` with the `monthly` rows whose `year` matches.

    Dates are normalized, and invalid dates and empty strings become null; nothing else changes. Each dataset
    is sorted by date across its part files, so a large year is still written by many tasks.
    """
    blanks_to_null = {
        name: nullif(col(name).cast("string"), lit(""))
        for name in ("id", "name", "hora_local")
    }
    selected_df = with_curated_date(monthly.filter(col("year").isin(list(years))))
    normalized_df = selected_df.withColumns(
        {**blanks_to_null, "data_local": col("local_date")}
    )
    intraday_keys = (
        READ_ORDER if set(READ_ORDER) <= set(monthly.columns) else ("hora_local", "id")
    )
    sort_keys = [*YEAR_PARTITION_SCHEMA.names, "data_local", *intraday_keys]

    year_count_exprs = {str(year): expr(f"count_if(year = {year:d})") for year in years}
    output_metrics = ObservedMetrics(
        normalized_df.repartitionByRange(*sort_keys), **year_count_exprs
    )
    sorted_df = output_metrics.rows.sortWithinPartitions(*sort_keys).select(
        *YEAR_PARTITION_SCHEMA.names, *YEARLY_LINE.names
    )
    write_csv(sorted_df, store_path, replacing=YEAR_PARTITION_SCHEMA.names)

    row_counts = {int(year): count for year, count in output_metrics.result().items()}
    metrics = {
        "rows_per_year": row_counts,
        "missing_years": [year for year in years if not row_counts[year]],
    }
    return report(
        "consolidate_years",
        metrics,
        rows_per_park_and_year=lambda: _yearly_coverage(monthly, store_path, years),
    )


def _yearly_coverage(
    monthly: DataFrame, store_path: str, years: Sequence[int]
) -> DataFrame:
    """Return row counts per park, pivoted by year. Null indicates a missing year."""
    return (
        read_yearly(monthly.sparkSession, store_path)
        .groupBy("park_id")
        .pivot("year", list(years))
        .count()
    )

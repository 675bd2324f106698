"""Data quality audits for input files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, expr, lpad

from waitlens.functions.clock import two_digits
from waitlens.operators.adapters import with_curated_date
from waitlens.operators.dedupe import union_sources
from waitlens.operators.routing import route_files_to_parks, with_backfill_window
from waitlens.sources.loose_csv import describe_files, with_field_counts
from waitlens.sources.text_files import with_file_lineage


def build_poll_file_audit(files: DataFrame) -> DataFrame:
    """Report each file's status and, for loadable files, the CSV dialect and dropped and padded line counts."""
    file_stats = with_field_counts(describe_files(files)).selectExpr(
        "file_path",
        "status",
        "if(status = 'ok', delimiter, NULL) AS delimiter",
        "if(status = 'ok', header, NULL) AS header",
        "bigint(array_size(widths)) AS data_lines",
        "bigint(array_size(filter(widths, width -> width > size(header)))) AS long_lines",
        "bigint(array_size(filter(widths, width -> width < size(header)))) AS short_lines",
    )
    return file_stats.withColumn("rows_read", expr("data_lines - long_lines"))


def build_backfill_plan(files: DataFrame, parks: DataFrame) -> DataFrame:
    """Return each file's park and date, and whether it falls within that park's backfill window."""
    routed_files = with_backfill_window(route_files_to_parks(files, parks), parks)
    return routed_files.select(
        "file_path", "file_name", "park_id", "matches", "file_date", "in_window"
    )


def curated_file_lineage(curated: DataFrame) -> DataFrame:
    """Report each monthly file's date range and row counts, including `misfiled` rows from another month."""
    daily_counts = with_curated_date(
        curated.groupBy("file_path", "data_local").agg(count("*").alias("size"))
    )
    year = lpad(F.year("local_date"), 4, "0")
    month = two_digits(F.month("local_date"))
    matches_file_month = equal_null(year, "year_file") & equal_null(month, "month_file")
    return (
        with_file_lineage(daily_counts)
        .withColumn("in_place", matches_file_month)
        .groupBy("file_path", "year_file", "month_file")
        .agg(
            F.sum("size").alias("row_count"),
            expr("sum(if(local_date IS NULL, size, 0)) AS bad_dates"),
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
            expr("sum(if(local_date IS NULL OR in_place, 0, size)) AS misfiled"),
        )
    )


def build_load_audit(files: DataFrame | None, **stages: DataFrame) -> DataFrame:
    """Count the rows per file at each of the named load `stages`.

    If the `files` listing is provided, files with no rows in any stage are included with zero counts.
    """
    inputs = [*stages.values()] if files is None else [*stages.values(), files]
    tagged_rows = union_sources(*[df.select("file_path") for df in inputs])
    stage_counts = [
        count_if(col("source_rank") == rank).alias(name)
        for rank, name in enumerate(stages)
    ]
    return tagged_rows.groupBy("file_path").agg(*stage_counts)

"""Overwrite monthly partitions of the curated store with reprocessed data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from waitlens.functions.parsing import parse_integer
from waitlens.operators.adapters import to_curated_layout, with_curated_date
from waitlens.operators.cleaning import filter_valid_polls
from waitlens.operators.rides import filter_rides
from waitlens.reports import Report, report
from waitlens.scratch import materialize
from waitlens.sources.curated import (
    MONTH_PARTITION_SCHEMA,
    read_monthly,
    list_month_partitions,
    with_month_partition_columns,
    write_monthly,
)


def import_curated(curated_df: DataFrame, store: str) -> None:
    """Write hand-edited curated rows to a monthly store, partitioned by their date; rows without one are dropped.

    An id such as `41443.0` is stored as an integer, and an id that isn't an integer is stored as null.
    """
    dated_df = with_curated_date(curated_df).filter("local_date IS NOT NULL")
    typed_columns = {
        "data_local": col("local_date"),
        "id": parse_integer(col("id").cast("string")),
    }
    write_monthly(dated_df.withColumns(typed_columns), store)


def reprocess_polls(polls: DataFrame, parks: DataFrame, rides: DataFrame) -> DataFrame:
    """Convert backed-up polls to curated rows, keeping listed rides with a valid wait time at any hour."""
    return to_curated_layout(
        filter_valid_polls(filter_rides(polls, rides, "id"), parks)
    )


def replace_months(batch_df: DataFrame, store: str) -> Report:
    """Overwrite each park-month partition for which the curated `batch_df` has rows.

    The report's `months` lists every month in the store after the write as `kept`, `replaced` or `added`.
    """
    spark = batch_df.sparkSession
    partition_cols = MONTH_PARTITION_SCHEMA.names
    existing_months_df = list_month_partitions(spark, store).withColumn(
        "action", lit("replaced")
    )
    batch_months_df = (
        with_month_partition_columns(batch_df).select(*partition_cols).distinct()
    )
    changes_df = materialize(
        batch_months_df.join(existing_months_df, partition_cols, "left").fillna(
            {"action": "added"}
        ),
        "changed-months",
    )
    write_monthly(batch_df, store)

    def summarize_months() -> DataFrame:
        by_month = read_monthly(spark, store).groupBy(*partition_cols)
        counts_df = by_month.agg(
            count("*").alias("row_count"),
            count_distinct("data_local").alias("day_count"),
            expr("ifnull(sum(wait_time), 0) AS wait_sum"),
        )
        summary_df = counts_df.join(changes_df, partition_cols, "left").fillna(
            {"action": "kept"}
        )
        return summary_df.select(
            *partition_cols, "action", "row_count", "day_count", "wait_sum"
        )

    totals_df = changes_df.selectExpr(
        "count_if(action = 'replaced') AS months_replaced",
        "count_if(action = 'added') AS months_added",
    )
    return report("replace_months", totals_df.first().asDict(), months=summarize_months)

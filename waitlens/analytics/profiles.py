"""Wait-time profiles per ride. `readings` are localized observations; see `localize_observations`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    expr,
    ifnull,
    lag,
    lit,
    month,
    percentile_approx,
    row_number,
    trunc,
    when,
    year,
)

from waitlens.operators.aliases import with_display_name
from waitlens.operators.filters import (
    drop_incomplete,
    filter_local_hours,
    filter_positive_wait,
    filter_wait_range,
)
from waitlens.operators.rides import enrich_land, with_park_flag
from waitlens.rules import CHART_HOURS, UNKNOWN_LAND


def hourly_profile(
    readings: DataFrame, aliases: DataFrame, hours: tuple[int, int] = CHART_HOURS
) -> DataFrame:
    """Return the mean positive wait per park, ride name and local hour, over all history.

    Rides are grouped by display name, so one that was renamed or given a new id keeps a single profile.
    """
    positive_waits = filter_local_hours(filter_positive_wait(readings), hours)
    return means_by_display_name(
        _sums_by_stored_name(positive_waits, "local_hour"), aliases, "local_hour"
    )


def _sums_by_stored_name(positive_waits: DataFrame, period_col: str) -> DataFrame:
    return positive_waits.groupBy("park_id", "ride_name", period_col).agg(
        F.sum("wait_time").alias("positive_sum"), count("*").alias("positive_count")
    )


def means_by_display_name(
    sums: DataFrame, aliases: DataFrame, period_col: str
) -> DataFrame:
    """Aggregate `positive_sum` and `positive_count` into a `mean_wait` per park, display name and `period_col`.

    Resolving aliases after pre-aggregation takes a few lookups per name instead of one per reading.
    """
    named_sums = with_display_name(sums.filter("positive_count > 0"), aliases)
    return named_sums.groupBy("park_id", "name", period_col).agg(
        expr("sum(positive_sum) / sum(positive_count) AS mean_wait"),
        F.sum("positive_count").alias("readings"),
    )


def peak_hours(profile: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each ride's hours in an `hourly_profile` by descending mean wait and flag the first `top_n` as peaks.

    Ties go to the earlier hour. Rides with fewer than `top_n` hours have too little data and are not flagged.
    """
    ride_window = Window.partitionBy("park_id", "name")
    rank = row_number().over(ride_window.orderBy(desc("mean_wait"), "local_hour"))
    is_peak = (col("hour_rank") <= top_n) & (count("*").over(ride_window) >= top_n)
    return (
        profile.drop("readings")
        .withColumn("hour_rank", rank)
        .withColumn("is_peak", is_peak)
    )


def wait_percentiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (5, 50, 90, 95),
    relative_error: float = 0.001,
) -> DataFrame:
    """Return approximate percentiles of positive waits per park, ride and local hour, as `p5`, `p50` and so on.

    Each value is an observed wait from a bounded-size sketch, with a rank error of at most `relative_error`.
    """
    positive_waits = drop_incomplete(
        filter_local_hours(filter_positive_wait(readings)), "ride_id"
    )
    approx_percentiles = percentile_approx(
        "wait_time", [p / 100 for p in percentiles], round(1 / relative_error)
    )
    keys = ["park_id", "ride_id", "local_hour"]
    aggregated = positive_waits.groupBy(*keys).agg(
        count("*").alias("readings"), approx_percentiles.alias("estimates")
    )
    percentile_exprs = [
        f"estimates[{index}] AS p{p}" for index, p in enumerate(percentiles)
    ]
    return aggregated.selectExpr(*keys, "readings", *percentile_exprs)


def busiest_rides_monthly(
    readings: DataFrame, aliases: DataFrame, top_n: int = 4
) -> DataFrame:
    """Return the `top_n` rides by mean wait per park and month, with each ride's rank in the previous month."""
    valid_waits = drop_incomplete(filter_wait_range(readings, low=1), "ride_name")
    sums = _sums_by_stored_name(
        valid_waits.withColumn("first_day", trunc("local_date", "month")), "first_day"
    )
    monthly_means = means_by_display_name(sums, aliases, "first_day")
    rank_window = Window.partitionBy("park_id", "first_day").orderBy(
        desc("mean_wait"), "name"
    )
    ride_window = Window.partitionBy("park_id", "name").orderBy("first_day")
    is_consecutive_month = lag("first_day").over(ride_window) == add_months(
        "first_day", -1
    )
    return (
        monthly_means.withColumn("position", row_number().over(rank_window))
        .withColumn(
            "previous_position",
            when(is_consecutive_month, lag("position").over(ride_window)),
        )
        .filter(col("position") <= top_n)
        .withColumns({"year": year("first_day"), "month": month("first_day")})
        .select(
            "park_id",
            "year",
            "month",
            "position",
            "name",
            "mean_wait",
            "readings",
            "previous_position",
        )
    )


def land_rollup(observations: DataFrame, rides: DataFrame) -> DataFrame:
    """Aggregate positive waits at the `ride`, `land` and `park` levels into one table.

    Curated parks take the land from their ride list; other parks keep the land stored on the observation.
    """
    positive_waits = drop_incomplete(
        filter_positive_wait(observations), "park_id", "ride_id"
    )
    ride_totals = positive_waits.groupBy(
        "park_id", "ride_id", col("land").alias("stored_land")
    ).agg(
        count("*").alias("readings"),
        F.sum("wait_time").alias("total"),
        F.max("wait_time").alias("longest"),
    )
    enriched = with_park_flag(enrich_land(ride_totals, rides), rides, "curated")
    land = when(col("curated"), col("land")).otherwise(
        ifnull("stored_land", lit(UNKNOWN_LAND))
    )
    keys = ["park_id", "land", "ride_id"]
    rollup = (
        enriched.withColumns({"land": land, "counted_ride": col("ride_id")})
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.sum("readings").alias("readings"),
            count_distinct("counted_ride").alias("ride_count"),
            expr("sum(total) / sum(readings) AS mean_wait"),
            F.max("longest").alias("max_wait"),
        )
    )
    level_expr = "CASE WHEN land IS NULL THEN 'park' WHEN ride_id IS NULL THEN 'land' ELSE 'ride' END AS level"
    return rollup.selectExpr(level_expr, "*")

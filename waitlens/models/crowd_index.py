"""A daily crowd index that controls for which rides were operating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, ln

from waitlens.models.cells import filter_valid_waits
from waitlens.scratch import materialize


def adjusted_crowd_index(readings: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Compute `adjusted_wait`, the wait for the park's typical ride, for each park-day.

    A plain mean drops when a popular ride is closed. Instead, the log of each ride's daily mean is decomposed into
    ride and day effects by alternating least squares over `num_iterations` iterations. The ride-day means are
    materialized once; each iteration reads them and shuffles only the much smaller per-day and per-ride sums.
    """
    if num_iterations < 1:
        raise ValueError("at least one sweep is needed")
    by_ride_day = filter_valid_waits(readings).groupBy(
        "park_id", "ride_id", "local_date"
    )
    log_means = materialize(
        by_ride_day.agg(ln(avg("wait_time")).alias("cell")), "ride-days"
    )
    day_keys = ["park_id", "local_date"]
    ride_keys = ["park_id", "ride_id"]

    def average_residuals(
        effects: DataFrame, join_keys: list[str], group_keys: list[str]
    ) -> DataFrame:
        grouped = log_means.join(
            materialize(effects.drop("cells"), "effects"), join_keys
        ).groupBy(*group_keys)
        return grouped.agg(
            expr("avg(cell - effect) AS effect"), count("*").alias("cells")
        )

    day_effects = log_means.groupBy(*day_keys).agg(
        avg("cell").alias("effect"), count("*").alias("cells")
    )
    for _ in range(1, num_iterations):
        day_effects = average_residuals(
            average_residuals(day_effects, day_keys, ride_keys), ride_keys, day_keys
        )
    return day_effects.selectExpr(
        *day_keys, "cells AS ride_count", "exp(effect) AS adjusted_wait"
    )

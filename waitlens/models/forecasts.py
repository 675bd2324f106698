"""Wait forecasts trained on dates before a cutoff and evaluated on dates from the cutoff onwards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, ifnull, lag, lit, struct

from waitlens.functions.columns import clamp
from waitlens.models.cells import aggregate_daily_waits, aggregate_hourly_waits
from waitlens.models.effects import EffectsModel, Term
from waitlens.operators.local_time import enrich_timezone
from waitlens.reports import Report, report
from waitlens.rules import MAX_WAIT
from waitlens.scratch import materialize

_RIDE_KEY = ("park_id", "ride_id")
_HOUR_KEY = (*_RIDE_KEY, "local_date", "local_hour")

# Seasonality is pooled across parks in the same time zone, which helps parks with a short history.
HOURLY_TERMS = (
    Term(_RIDE_KEY, 1),
    Term(("weekday",), 5),
    Term(("zone", "month"), 100),
    Term((*_RIDE_KEY, "local_hour"), 1),
)
DAILY_TERMS = (Term(("park_id",), 1), Term(("weekday",), 1), Term(("zone", "month"), 3))

# Next-hour model hyperparameters: the pseudo-count that shrinks a ride's hourly profile, the sample count at which
# the `surprise` feature gets half weight, and the L2 penalty that regularizes the regression towards "no change".
_SHAPE_SHRINKAGE = 2
_HALF_WEIGHT_CELLS = 10
_RIDGE_PENALTY = 20.0


@dataclass(frozen=True)
class ForecastResult:
    """Held-out rows with their `predicted_wait`, and a report comparing the model's error with a baseline's."""

    predictions: DataFrame
    report: Report


def _with_calendar_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "weekday(local_date) AS weekday", "month(local_date) AS month"
    )


def _clip_and_round(wait: Column) -> Column:
    """Clip a prediction to the valid wait range and round it to hide floating-point noise from summation order."""
    return F.round(clamp(wait, 1.0, float(MAX_WAIT)), 3).alias("predicted_wait")


def _evaluate_forecast(
    job_name: str, predictions: DataFrame, baseline_col: str
) -> ForecastResult:
    metrics = predictions.selectExpr(
        "count(*) AS held_out_cells",
        "avg(abs(predicted_wait - actual_wait)) AS model_error",
        f"avg(abs({baseline_col} - actual_wait)) AS baseline_error",
    )
    return ForecastResult(predictions, report(job_name, metrics.first().asDict()))


def _forecast_from_calendar(
    mean_waits: DataFrame,
    parks: DataFrame,
    cutoff: date,
    terms: Sequence[Term],
    keys: Sequence[str],
) -> DataFrame:
    """Forecast from calendar features only. The baseline is the training mean grouped by the first term's keys."""
    features_df = _with_calendar_features(
        enrich_timezone(
            materialize(mean_waits.select(*keys, "actual_wait"), "cells"), parks
        )
    )
    is_training = col("local_date") < cutoff
    train_df = features_df.filter(is_training)
    overall_mean = train_df.agg(avg("actual_wait")).first()[0]
    test_df = features_df.filter(~is_training & lit(overall_mean is not None))

    baseline_keys = list(terms[0].keys)
    group_means = train_df.groupBy(*baseline_keys).agg(
        avg("actual_wait").alias("own_mean")
    )
    predictions = (
        EffectsModel.fit(train_df, terms)
        .predict(test_df)
        .join(group_means, baseline_keys, "left")
    )
    baseline = ifnull("own_mean", lit(overall_mean)).alias("baseline_wait")
    return materialize(
        predictions.select(
            *keys, "actual_wait", baseline, _clip_and_round(exp("log_wait"))
        ),
        "forecast",
    )


def wait_forecast(
    readings: DataFrame, parks: DataFrame, cutoff: date
) -> ForecastResult:
    """Predict each ride's wait per date and hour from its popularity, hourly profile, weekday and season."""
    predictions = _forecast_from_calendar(
        aggregate_hourly_waits(readings), parks, cutoff, HOURLY_TERMS, _HOUR_KEY
    )
    return _evaluate_forecast("wait_forecast", predictions, "baseline_wait")


def crowd_day_forecast(
    readings: DataFrame, parks: DataFrame, cutoff: date
) -> ForecastResult:
    """Predict each park's mean wait per date from its historical level, weekday and season."""
    predictions = _forecast_from_calendar(
        aggregate_daily_waits(readings),
        parks,
        cutoff,
        DAILY_TERMS,
        ("park_id", "local_date"),
    )
    return _evaluate_forecast("crowd_day_forecast", predictions, "baseline_wait")


def _build_next_hour_features(hourly_waits: DataFrame) -> DataFrame:
    """Return ride-hours that have a preceding hour, with `previous_wait` and three features known before the hour starts.

    `usual_step` is the ride's typical change in wait at this hour. `surprise` is the previous hour's residual
    after accounting for the ride's history and the park's day so far; it tends to revert to the mean. `momentum`
    compares the previous hour's last wait with its mean. All three are log ratios.
    """
    base_model = EffectsModel.fit(hourly_waits.filter("training"), HOURLY_TERMS[:2])
    residuals = base_model.predict(hourly_waits).selectExpr(
        "*", "ln(actual_wait) - log_wait AS excess"
    )

    # Use leave-one-out profiles for training rows. Otherwise target leakage would overweight sparse profiles.
    ride_hour_window = Window.partitionBy(*_RIDE_KEY, "local_hour")
    weight = expr("double(training)")
    weighted_residual = expr("if(training, excess, 0)")
    profiled_df = residuals.withColumns(
        {
            "support": F.sum(weight).over(ride_hour_window) - weight,
            "others": F.sum(weighted_residual).over(ride_hour_window)
            - weighted_residual,
        }
    ).selectExpr("*", f"others / (support + {_SHAPE_SHRINKAGE}) AS shape")

    park_day_window = Window.partitionBy("park_id", "local_date").orderBy("local_hour")
    running_park_residual = avg(expr("excess - shape")).over(
        park_day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    ride_day_window = Window.partitionBy("park_id", "local_date", "ride_id").orderBy(
        "local_hour"
    )
    previous_row = lag(
        struct(
            "local_hour", "actual_wait", "closing_wait", "excess", "shape", "support"
        )
    )
    return (
        profiled_df.withColumn("park_mood", running_park_residual)
        .withColumn("before", previous_row.over(ride_day_window))
        .filter("before.local_hour = local_hour - 1")
        .selectExpr(
            *_HOUR_KEY,
            "training",
            "actual_wait",
            "before.actual_wait AS previous_wait",
            "shape - before.shape AS usual_step",
            "(before.excess - before.shape - park_mood)"
            f" * before.support / (before.support + {_HALF_WEIGHT_CELLS}) AS surprise",
            "ln(before.closing_wait / before.actual_wait) AS momentum",
        )
    )


def _fit_ridge(train_df: DataFrame, features: Sequence[str], target: str) -> np.ndarray:
    """Fit a ridge regression without an intercept, building the normal equations in a single aggregation."""
    moment_exprs = [
        f"ifnull(sum({left} * {right}), 0)"
        for left in features
        for right in (*features, target)
    ]
    moments = np.array(train_df.selectExpr(*moment_exprs).first()).reshape(
        len(features), -1
    )
    return np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), moments[:, -1]
    )


def next_hour_forecast(readings: DataFrame, cutoff: date) -> ForecastResult:
    """Predict each ride's next-hour wait by applying a learned correction to the previous hour's wait."""
    hourly_waits = _with_calendar_features(
        materialize(aggregate_hourly_waits(readings), "cells")
    )
    features_df = materialize(
        _build_next_hour_features(
            hourly_waits.withColumn("training", col("local_date") < cutoff)
        ),
        "cases",
    )
    features = ("usual_step", "surprise", "momentum")
    weights = _fit_ridge(
        features_df.filter("training"), features, "ln(actual_wait / previous_wait)"
    )
    log_change = sum(
        col(feature) * float(weight) for feature, weight in zip(features, weights)
    )
    predicted_wait = _clip_and_round(col("previous_wait") * exp(log_change))
    predictions = features_df.filter("NOT training").select(
        *_HOUR_KEY, "actual_wait", "previous_wait", predicted_wait
    )
    return _evaluate_forecast("next_hour_forecast", predictions, "previous_wait")

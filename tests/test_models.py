"""Tests for the models, using synthetic park data with known effects."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, when

from tests.helpers import create_df, observations, make_reading, rows, values
from waitlens.models import clusters, crowd_index, forecasts
from waitlens.operators.local_time import localize_observations

CUTOFF_DATE = date(2026, 4, 1)
PROFILE_SCHEMA = (
    "park_id long, ride_id long, morning double, afternoon double, evening double"
)


@pytest.fixture(scope="module")
def readings(world):
    """Two rides with different peak hours and doubled weekend waits, plus a park with no data before the cutoff."""
    profiles = {1: (10, 20, 40, 20), 2: (60, 45, 30, 15)}
    seasonal_rows = [
        make_reading(
            f"{day} {hour}:30",
            wait * (2 if day.weekday() >= 5 else 1),
            park=9,
            ride=ride,
        )
        for day in (CUTOFF_DATE + timedelta(offset) for offset in range(-56, 7))
        for ride, profile in profiles.items()
        for hour, wait in enumerate(profile, start=11)
    ]
    new_park_rows = [
        make_reading(f"{CUTOFF_DATE} {hour}:00", 30, park=8, ride=3)
        for hour in (12, 13)
    ]
    return localize_observations(
        observations(
            *seasonal_rows,
            *new_park_rows,
            make_reading(f"{CUTOFF_DATE} 12:00", 990, park=9, ride=1),
        ),
        world.parks,
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.wait_forecast, forecasts.crowd_day_forecast]
)
def test_calendar_forecasts_beat_baseline_without_holdout_leakage(
    forecast, readings, world
):
    result = forecast(readings, world.parks, CUTOFF_DATE)
    assert (
        result.report.figures["model_error"]
        < 0.3 * result.report.figures["baseline_error"]
    )
    assert 8 in values(result.predictions.dropna(), "park_id")

    perturbed_wait = when(
        (col("local_date") >= CUTOFF_DATE) & (col("wait_time") <= 300), 7
    ).otherwise(col("wait_time"))
    perturbed_result = forecast(
        readings.withColumn("wait_time", perturbed_wait), world.parks, CUTOFF_DATE
    )
    assert values(perturbed_result.predictions, "predicted_wait") == pytest.approx(
        values(result.predictions, "predicted_wait")
    )


def test_next_hour_forecast_depends_only_on_earlier_hours(readings):
    result = forecasts.next_hour_forecast(readings, CUTOFF_DATE)
    assert (
        result.report.figures["model_error"]
        < 0.5 * result.report.figures["baseline_error"]
    )

    is_future = expr(
        f"local_date > '{CUTOFF_DATE}' OR (local_date = '{CUTOFF_DATE}' AND local_hour >= 13)"
    )
    perturbed_df = readings.withColumn(
        "wait_time", when(is_future, 7).otherwise(col("wait_time"))
    )
    early_hours_filter = f"local_date = '{CUTOFF_DATE}' AND local_hour <= 13"
    perturbed_predictions = values(
        forecasts.next_hour_forecast(perturbed_df, CUTOFF_DATE).predictions.filter(
            early_hours_filter
        ),
        "predicted_wait",
    )
    assert perturbed_predictions == pytest.approx(
        values(result.predictions.filter(early_hours_filter), "predicted_wait")
    )


def test_only_next_hour_forecast_predicts_without_training_data(readings, world):
    early_cutoff = date(2020, 1, 1)
    assert forecasts.wait_forecast(
        readings, world.parks, early_cutoff
    ).predictions.isEmpty()
    predictions_df = forecasts.next_hour_forecast(readings, early_cutoff).predictions
    assert (
        values(predictions_df, "predicted_wait")
        == values(predictions_df, "previous_wait")
        != []
    )


def test_crowd_index_is_unaffected_by_closure_of_busiest_ride(world):
    normal_rows = [
        make_reading(f"2026-04-0{day} 15:00", wait, ride=ride)
        for day in (1, 2)
        for ride, wait in ((1, 10), (2, 90))
    ]
    df = localize_observations(
        observations(*normal_rows, make_reading("2026-04-03 15:00", 10, ride=1)),
        world.parks,
    )
    adjusted_waits = values(crowd_index.adjusted_crowd_index(df), "adjusted_wait")
    assert adjusted_waits == pytest.approx([adjusted_waits[0]] * 3, rel=1e-4)


def test_clustering_orders_labels_by_descending_morning_wait_and_handles_tiny_inputs():
    profiles = [(1.6, 0.8, 0.6), (1.0, 1.0, 1.0), (0.7, 1.6, 0.7), (0.5, 0.9, 1.6)]
    result = clusters.cluster_profiles(
        create_df(
            PROFILE_SCHEMA, *[(1, ride, *profiles[ride % 4]) for ride in range(12)]
        )
    )
    assert rows(result.rides, "ride_id", "cluster") == [
        (ride, ride % 4) for ride in range(12)
    ]
    assert [cluster["size"] for cluster in result.report.figures["clusters"]] == [3] * 4
    assert values(
        clusters.cluster_profiles(
            create_df(PROFILE_SCHEMA, (1, 1, *profiles[0]))
        ).rides,
        "cluster",
    ) == [0]
    assert clusters.cluster_profiles(create_df(PROFILE_SCHEMA)).rides.isEmpty()

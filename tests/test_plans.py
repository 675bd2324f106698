"""Validate every plan on the sample tables against its reference SQL or a brute-force implementation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from importlib import import_module
from pathlib import Path

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, edit_distance, folded, rows, unaccented
from waitlens.plans import audits_sql, models_sql, rides_sql
from waitlens.plans.catalog import PLANS

STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(spark, folder, duck, name):
    assert_matches_sql(PLANS[name](spark, folder), duck, STATEMENTS[name])


def test_every_plan_without_reference_sql_has_dedicated_test():
    untested = [
        name
        for name in PLANS.keys() - STATEMENTS.keys()
        if f"test_{name}" not in globals()
    ]
    assert untested == []


def test_every_plan_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in PLANS if f"`{name}`" not in query_docs] == []


def test_name_match_keys(spark, folder, duck):
    counts = duck.sql(
        "SELECT ride_name, count(*) FROM observations WHERE ride_name IS NOT NULL GROUP BY 1"
    ).fetchall()
    variant_counts = Counter(folded(name) for name, _ in counts)
    expected = [
        (
            name,
            folded(name),
            unaccented(name),
            name.title(),
            count,
            variant_counts[folded(name)],
        )
        for name, count in counts
    ]
    assert rows(PLANS["name_match_keys"](spark, folder)) == sorted(expected)


def test_suggest_name_matches(spark, folder, duck):
    names = duck.sql(
        "SELECT park_id, ride FROM legacy_export UNION ALL SELECT park_id, ride_name FROM split_export"
    )
    rides_by_park = defaultdict(list)
    for park, ride, name in duck.sql(
        "SELECT park_id, ride_id, ride_name FROM rides"
    ).fetchall():
        rides_by_park[park].append((ride, name))
    expected = []
    for (park, name), count in Counter(names.fetchall()).items():
        if name is not None and rides_by_park[park]:
            candidates = [
                (edit_distance(folded(name), folded(canonical)), -ride, canonical)
                for ride, canonical in rides_by_park[park]
            ]
            distance, negated_id, canonical = min(candidates)
            if 1 <= distance <= 3:
                expected.append((park, name, -negated_id, canonical, distance, count))
    assert expected
    assert rows(PLANS["suggest_name_matches"](spark, folder)) == sorted(expected)


def test_ride_identity_groups(spark, folder, duck):
    observed_rides = duck.sql(
        "SELECT DISTINCT park_id, ride_id, ride_name FROM observations"
    ).fetchall()
    alias_rules = duck.sql(
        "SELECT pattern, canonical FROM ride_aliases WHERE match_kind != 'contains'"
    ).fetchall()
    alias_edges = [
        (folded(pattern), folded(canonical)) for pattern, canonical in alias_rules
    ]
    edges_by_park = defaultdict(list)
    for park, ride, name in observed_rides:
        if park is not None and ride is not None:
            edges_by_park[park].append((ride, folded(name or "")))
    expected = []
    for park, edges in edges_by_park.items():
        adjacency = defaultdict(set)
        for src, dst in edges + alias_edges:
            if "" not in (src, dst):
                adjacency[src].add(dst)
                adjacency[dst].add(src)
        for ride in {ride for ride, _ in edges}:
            visited, frontier = set(), {ride}
            while frontier:
                visited |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in adjacency[node]
                } - visited
            component_ids = [node for node in visited if isinstance(node, int)]
            expected.append((park, ride, min(component_ids), len(component_ids)))
    assert max(size for *_, size in expected) > 1
    assert rows(PLANS["ride_identity_groups"](spark, folder)) == sorted(expected)


def test_approx_distinct_readings(spark, folder, duck):
    exact = sorted(duck.sql(audits_sql.DISTINCT_READINGS).fetchall())
    estimated = rows(PLANS["approx_distinct_readings"](spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, row_count, estimate), (*_, exact_count) in zip(estimated, exact):
        assert 1 <= estimate <= row_count
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_approx_wait_percentiles(spark, folder, duck):
    exact = sorted(duck.sql(rides_sql.HOURLY_WAIT_LISTS).fetchall())
    estimated = rows(PLANS["approx_wait_percentiles"](spark, folder))
    assert [row[:4] for row in estimated] == [
        (*key, len(waits)) for *key, waits in exact
    ]
    for row, (*_, waits) in zip(estimated, exact):
        assert list(row[4:]) == sorted(row[4:])
        for quantile, estimate in zip((0.05, 0.5, 0.9, 0.95), row[4:], strict=True):
            assert estimate in waits
            assert bisect_left(waits, estimate) <= (quantile + 0.01) * len(waits)
            assert bisect_right(waits, estimate) >= (quantile - 0.01) * len(waits)


def relative_mae(predictions, baseline_col: str) -> float:
    """Return the ratio of the model's mean absolute error to the baseline's."""
    predicted, baseline, actual = np.array(
        rows(predictions, "predicted_wait", baseline_col, "actual_wait")
    ).T
    assert ((predicted >= 1) & (predicted <= 300)).all()
    return np.abs(predicted - actual).mean() / np.abs(baseline - actual).mean()


def test_wait_forecast(spark, folder, duck):
    predictions = PLANS["wait_forecast"](spark, folder)
    assert_matches_sql(
        predictions.drop("predicted_wait"), duck, models_sql.HELD_OUT_HOURS
    )
    assert relative_mae(predictions, "baseline_wait") <= 0.85


def test_crowd_day_forecast(spark, folder, duck):
    predictions = PLANS["crowd_day_forecast"](spark, folder)
    assert_matches_sql(
        predictions.drop("predicted_wait"), duck, models_sql.HELD_OUT_DAYS
    )
    assert relative_mae(predictions, "baseline_wait") <= 0.95


def test_next_hour_forecast(spark, folder, duck):
    predictions = PLANS["next_hour_forecast"](spark, folder)
    assert_matches_sql(
        predictions.drop("predicted_wait"), duck, models_sql.HELD_OUT_NEXT_HOURS
    )
    assert relative_mae(predictions, "previous_wait") < 1


def test_ride_profile_clusters(spark, folder, duck):
    clustered_df = PLANS["ride_profile_clusters"](spark, folder)
    assert_matches_sql(clustered_df.drop("cluster"), duck, models_sql.RIDE_PROFILES)
    matrix = np.array(rows(clustered_df, "cluster", "morning", "afternoon", "evening"))
    labels, profiles = matrix[:, 0], matrix[:, 1:]

    def sum_squared_deviations(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(labels) == {0, 1, 2, 3}
    assert sum(
        sum_squared_deviations(profiles[labels == label]) for label in range(4)
    ) <= 0.3 * sum_squared_deviations(profiles)

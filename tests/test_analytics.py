"""Test the analytics views on edge cases that the sample tables rarely cover."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import (
    edit_distance,
    folded,
    create_df,
    observations,
    payload,
    make_poll,
    make_reading,
    rows,
    parse_utc,
    values,
)
from waitlens import schemas
from waitlens.analytics import (
    calendars,
    correlation,
    crowds,
    heatmaps,
    live,
    operations,
    profiles,
    rollups,
)
from waitlens.jobs.publish import build_dashboard_views
from waitlens.operators.local_time import localize_observations
from waitlens.quality import names, polls
from waitlens.quality.readings import find_collection_gaps


@pytest.fixture
def local(world):
    """Return a factory for localized readings. It uses an unconfigured park, so local time equals UTC."""

    def make_localized_df(*readings: tuple):
        return localize_observations(
            observations(*[(9, *row[1:]) for row in readings]), world.parks
        )

    return make_localized_df


def days(*waits: tuple):
    return create_df(
        "park_id long, local_date date, wait long",
        *[(p, date.fromisoformat(d), w) for p, d, w in waits],
    )


def test_zero_waits_are_included_in_heatmap_but_excluded_from_profile(local, world):
    busy_readings = [make_reading("2026-04-10 22:59:59", wait) for wait in (0, 10, 20)]
    idle_readings = [
        make_reading("2026-04-10 08:00", wait, name=None) for wait in (0, 0, 1)
    ]
    df = local(
        *busy_readings,
        *idle_readings,
        make_reading("2026-04-10 12:20", None),
        make_reading("2026-04-10 23:00", 99),
    )
    assert rows(
        profiles.hourly_profile(df, world.aliases), "local_hour", "mean_wait"
    ) == [(8, 1.0), (22, 15.0)]
    assert rows(
        heatmaps.day_heatmap(df, world.aliases, [20]),
        "bucket",
        "wait",
        "stopped",
        "heat",
    ) == [
        ("08:00", 0, True, None),
        ("12:20", None, True, None),
        ("22:40", 10, False, 0.0),
    ]
    with pytest.raises(ValueError, match="divide an hour"):
        heatmaps.day_heatmap(df, world.aliases, [45])


def test_both_heatmap_layouts_contain_the_same_cells(local, world):
    readings = [("08:14", "a", 10), ("08:15", "a", 0), ("22:45", "B", 30)]
    df = local(
        *[
            make_reading(f"2026-04-10 {time}", wait, name=name)
            for time, name, wait in readings
        ]
    )
    by_ride_df = heatmaps.heatmap_by_ride(df, world.aliases, width=15)
    assert rows(by_ride_df, "position", "h08", "h08_15", "h22_45") == [
        (1, None, None, 30),
        (2, 10, None, None),
    ]
    assert rows(
        heatmaps.heatmap_by_time(df, world.aliases, width=15),
        "bucket",
        "names",
        "waits",
    ) == [
        ("08:00", ["B", "a"], [None, 10]),
        ("08:15", ["B", "a"], [None, None]),
        ("22:45", ["B", "a"], [30, None]),
    ]


def test_ride_has_three_peak_hours_or_none():
    hourly_rows = [(1, "flat", hour, 10.0) for hour in (9, 10, 11, 12)] + [
        (1, "new", hour, 50.0) for hour in (9, 10)
    ]
    peaks_df = profiles.peak_hours(
        create_df(
            "park_id long, name string, local_hour int, mean_wait double", *hourly_rows
        )
    )
    assert rows(peaks_df.filter("is_peak"), "name", "local_hour") == [
        ("flat", 9),
        ("flat", 10),
        ("flat", 11),
    ]


def test_crowd_score_is_scaled_between_per_park_percentiles():
    varied_waits = [
        (1, f"2025-01-0{day}", wait)
        for day, wait in enumerate((10, 20, 30, 40, 100), start=1)
    ]
    scored_df = crowds.crowd_score(
        days(*varied_waits, (2, "2025-01-01", 30), (2, "2025-01-02", 30))
    )
    assert set(rows(scored_df, "park_id", "p5", "p90", "p95")) == {
        (1, 12, 76, 88),
        (2, 30, 30, 30),
    }
    assert rows(
        scored_df.filter("wait != 20"),
        "park_id",
        "wait",
        "score",
        "extreme",
        "highlight",
    ) == [
        (1, 10, 0, False, True),
        (1, 30, 18 / 76, False, False),
        (1, 40, 28 / 76, False, False),
        (1, 100, None, True, True),
        *[(2, 30, None, False, False)] * 2,
    ]


def test_wait_equal_to_percentile_threshold_is_not_extreme():
    sizes = range(21, 222, 20)
    waits = [
        (size, str(date(2024, 1, 1) + timedelta(n)), 20 + 3 * n)
        for size in sizes
        for n in range(size)
    ]
    extreme_counts_df = (
        crowds.crowd_score(days(*waits)).filter("extreme").groupBy("park_id").count()
    )
    assert rows(extreme_counts_df) == [(size, (size - 1) // 20) for size in sizes]


def test_missing_year_falls_back_to_latest_year_per_park():
    daily_df = days(
        (1, "2025-03-01", 1),
        (1, "2026-03-01", 2),
        (2, "2023-03-01", 3),
        (2, "2024-04-01", 4),
    )
    assert rows(crowds.filter_period(daily_df, 2025), "wait", "fell_back") == [
        (1, False),
        (4, True),
    ]
    assert values(crowds.filter_period(daily_df, 2025, fallback=False), "wait") == [1]
    assert values(crowds.filter_period(daily_df, 2025, month=4), "wait") == [4]


def test_single_day_produces_full_month_grid():
    grid_rows = rows(
        calendars.month_grid(days((1, "2025-03-31", 25))),
        "week_row",
        "month_name",
        "mon",
        "days",
    )
    assert grid_rows == [
        *[(row, "Março", None, [None] * 7) for row in range(5)],
        (5, "Março", 25, [31] + [None] * 6),
    ]


def test_evenly_split_week_is_assigned_to_earlier_month():
    weeks_df = calendars.dominant_month(
        days((1, "2024-01-24", 5), (1, "2024-01-31", 5), (1, "2024-02-01", 5))
    )
    assert rows(calendars.with_month_labels(weeks_df), "week", "month", "label") == [
        (4, 1, None),
        (5, 1, "JANEIRO"),
    ]


def test_open_ride_with_zero_wait_is_ranked_but_reported_closed(world):
    snapshots_df = create_df(
        schemas.LIVE_SNAPSHOTS,
        (1, 1, parse_utc("2026-04-10 12:00"), payload((10, True, 45))),
        (2, 1, parse_utc("2026-04-10 12:00"), payload((10, True, 0), (99, True, 60))),
        (4, 2, parse_utc("2026-04-10 11:00"), payload((20, True, 30))),
        (3, 2, parse_utc("2026-04-10 12:00"), None),
    )
    current_df = live.current_rides(snapshots_df, world.rides)
    assert rows(live.longest_queues(current_df)) == [(1, 1, 10, "ride 10", 0)]
    assert rows(live.status_board(current_df), "display_name", "status") == [
        ("Ride 10", "Fechado")
    ]
    counts_df = live.open_closed_counts(snapshots_df, world.rides)
    assert rows(counts_df, "park_id", "open_rides", "closed_rides") == [
        (1, 0, 1),
        (2, 0, 0),
    ]


def test_quarter_hour_without_readings_ends_downtime_episode(local):
    waits = {"10:00": 20, "10:15": 0, "10:44": -5, "11:00": 0, "11:15": 5, "22:45": 0}
    episodes_df = operations.downtime_episodes(
        local(
            *[make_reading(f"2026-04-10 {time}", wait) for time, wait in waits.items()]
        )
    )
    assert rows(episodes_df, "ended_at", "minutes", "ran_before", "ran_after") == [
        (datetime(2026, 4, 10, 10, 45), 30, True, False),
        (datetime(2026, 4, 10, 11, 15), 15, False, True),
        (datetime(2026, 4, 10, 23, 0), 15, False, False),
    ]


def test_reading_spanning_midnight_is_attributed_to_its_start_date(world):
    waits = [
        ("10 23:55:00.1", 10),
        ("10 23:55:00.9", 30),
        ("11 00:05", 0),
        ("11 00:06", 60),
        ("11 09:00", 20),
    ]
    df = observations(
        *[make_reading(f"2026-04-{day_time}", wait, park=9) for day_time, wait in waits]
    )
    assert rows(
        operations.time_weighted_wait(df, world.parks),
        "covered_seconds",
        "weighted_wait",
    ) == [
        (600, 30.0),
        (1800, 40.0),
    ]


def test_gaps_are_reported_only_between_covered_days(local, world):
    covered_df = local(
        *[make_reading(f"2026-04-{day}", None) for day in (10, 11, 15, 17)]
    )
    backup_df = create_df(
        schemas.RAW_POLLS,
        *[
            make_poll(1, f"2026-04-{day:02d}", 5, park=9)
            for day in (9, 11, 12, 12, 14, 20)
        ],
    )
    assert rows(
        find_collection_gaps(covered_df, backup_df, world.parks, world.calendar)
    ) == [
        (9, date(2026, 4, 12), date(2026, 4, 14), 3, 0, 3, 2),
        (9, date(2026, 4, 16), date(2026, 4, 16), 1, 0, 0, 0),
    ]


def test_median_lag_is_interpolated_for_even_row_count():
    noon = parse_utc("2026-04-10 12:00")
    lagged_rows = [
        (1, noon, noon - timedelta(seconds=lag)) for lag in (-5, 10, 10, 15, 900, 901)
    ]
    df = create_df(
        "park_id long, collected_at timestamp, last_updated_api timestamp", *lagged_rows
    )
    assert rows(polls.compute_feed_staleness(df)) == [
        (1, date(2026, 4, 10), 6, 1, 1, 12.5, 901)
    ]


def test_ride_ids_are_linked_through_unobserved_names(world):
    observed_names = [
        (1, 5, "never used"),
        (1, 6, "SKY DROP"),
        (1, 6, "Comet"),
        (1, 7, "Cométe"),
        (1, 8, "comet"),
    ]
    observed_names += [(2, 9, "Comet"), (1, 3, " "), (1, 4, " "), (1, 2, None)]
    df = observations(
        *[
            make_reading(None, None, park, ride, name)
            for park, ride, name in observed_names
        ]
    )
    groups_df = names.ride_identity_groups(df, world.aliases)
    assert rows(groups_df.filter("group_size > 1"), "ride_id", "group_id") == [
        (5, 5),
        (6, 5),
        (8, 5),
    ]
    assert groups_df.count() == 8


def test_name_suggestions_measure_edit_distance_in_unicode_code_points():
    rng = random.Random(17)

    def random_word() -> str:
        return "".join(rng.choices("aяラ😀", k=rng.randint(0, 14)))

    ride_rows = [(ride, 1, random_word(), None) for ride in range(25)]
    legacy_names = sorted({random_word() for _ in range(600)})
    expected = []
    for name in legacy_names:
        distance, negated_id = min(
            (edit_distance(folded(name), folded(ride_name)), -ride)
            for ride, _, ride_name, _ in ride_rows
        )
        if 1 <= distance <= 3:
            expected.append((name, -negated_id, distance))
    legacy_df = create_df(
        "park_id long, ride string", *[(1, name) for name in legacy_names]
    )
    suggestions_df = names.suggest_name_matches(
        legacy_df, create_df(schemas.SPLIT_EXPORT), create_df(schemas.RIDES, *ride_rows)
    )
    assert rows(suggestions_df, "name", "ride_id", "distance") == expected


@pytest.mark.parametrize("rides_per_group", [2, 128])
def test_correlations_are_independent_of_group_size(rides_per_group):
    rng = random.Random(11)
    hours = [
        (date(2025, 12, 29) + timedelta(day), hour)
        for day in range(6)
        for hour in range(10, 16)
    ]
    waits = {
        ride: {hour: rng.randint(1, 300) for hour in rng.sample(hours, 20)}
        for ride in range(8)
    }
    waits[8] = dict.fromkeys(hours, 15)
    hourly_df = create_df(
        "park_id long, ride_id long, local_date date, local_hour int, actual_wait double",
        *[
            (1, ride, *hour, float(wait))
            for ride, series in waits.items()
            for hour, wait in series.items()
        ],
    )
    expected = []
    for a, b in combinations(waits, 2):
        paired_waits = np.array(
            [
                (waits[a][hour], waits[b][hour])
                for hour in waits[a].keys() & waits[b].keys()
            ]
        )
        if len(paired_waits) >= 10:
            pearson = (
                None
                if b == 8
                else pytest.approx(np.corrcoef(paired_waits.T)[0, 1], abs=1e-6)
            )
            expected.append((1, a, b, len(paired_waits), pearson))
    assert (
        rows(correlation.ride_correlation(hourly_df, rides_per_group=rides_per_group))
        == expected
    )


def test_views_from_rollup_match_views_from_raw_readings(world):
    rng = random.Random(13)
    readings = [
        make_reading(
            str(datetime(2025, 11, 1) + timedelta(minutes=rng.randrange(3000))),
            rng.choice([None, -5, 0, 5, 10, 45]),
            park=rng.randint(1, 4),
            name=rng.choice([None, "Sky Tower", "Sky Drop"]),
        )
        for _ in range(3000)
    ]
    inputs = (observations(*readings), create_df(schemas.LIVE_SNAPSHOTS), world)
    direct_views = build_dashboard_views(*inputs)
    rollup_views = build_dashboard_views(
        *inputs,
        rollups.quarter_hour_sums(localize_observations(inputs[0], world.parks)),
    )
    for name in ("peak_hours", "daily_average", "day_heatmap"):
        assert rows(rollup_views[name]) == rows(direct_views[name])

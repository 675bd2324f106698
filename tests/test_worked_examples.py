"""Query tests on small synthetic inputs, with expected results computed by hand, not by a reference implementation.

Park 1 is curated and three hours behind UTC. Park 9 isn't configured, so its local time is UTC.
"""

from __future__ import annotations

from datetime import date, datetime
from unittest.mock import patch

import pytest

from tests.helpers import create_df, payload, make_poll, make_reading, rows, parse_utc
from waitlens import schemas
from waitlens.plans.catalog import PLANS
from waitlens.sources.tables import TableReader


@pytest.fixture
def query(spark, world):
    """Return a function that runs a query on the given rows and default dimension tables and returns sorted rows."""

    def run_query(name: str, **input_rows: list[tuple]) -> list[tuple]:
        tables = dict(
            parks=world.parks,
            rides=world.rides,
            ride_aliases=world.aliases,
            park_calendar=world.calendar,
        )
        tables |= {
            table: create_df(schemas.TABLES[table], *records)
            for table, records in input_rows.items()
        }
        with patch.object(TableReader, "__getitem__", lambda _, table: tables[table]):
            return rows(PLANS[name](spark, "unused"))

    return run_query


def plain(timestamp: str | None, *waits: int | None, **fields) -> list[tuple]:
    """Build one reading per wait for park 9, all with the same timestamp."""
    return [make_reading(timestamp, wait, park=9, **fields) for wait in waits]


def curated(file_path: str, day: str | None, *waits: int | None) -> list[tuple]:
    """Build one curated row per wait for the given file and date."""
    return [(file_path, 0, 1, "10", "P", True, wait, day, "10:00") for wait in waits]


def test_selector_values_applies_chart_hours_to_rides_but_not_years(query):
    observations = [
        make_reading("2026-01-01 02:59", 5, name="Night Owl"),
        make_reading("2026-04-11 01:59", 5, name="apple"),
        make_reading("2026-04-10 11:00", 5, name="Sky Tower"),
        make_reading("2026-04-10 11:00", 5, name="Sky Drop"),
        make_reading("2026-04-10 11:00", 5, name=None),
        make_reading("2024-04-10 11:00", 0, name="Idle"),
    ]
    assert query("selector_values", observations=observations) == [
        (1, "ride", "Sky Drop", 1),
        (1, "ride", "apple", 2),
        (1, "year", "2025", 1),
        (1, "year", "2026", 2),
    ]


def test_year_grid_splits_week_at_year_boundary_and_rounds_half_to_even(query):
    waits_by_day = {
        "2024-12-31": [23, 24],
        "2025-01-01": [22, 0],
        "2025/01/01 00:00:00": [23],
        "2025-01-06": [7],
        "x": [9],
    }
    grid = query(
        "year_grid",
        curated_waits=[
            row
            for day, waits in waits_by_day.items()
            for row in curated("a", day, *waits)
        ],
    )
    assert grid == [
        (1, 2024, 53, None, 24, *[None] * 5, ["", "31/12", "", "", "", "", ""]),
        (1, 2025, 0, None, None, 22, *[None] * 4, ["", "", "1/1", "", "", "", ""]),
        (1, 2025, 1, 7, *[None] * 6, ["6/1", "", "", "", "", "", ""]),
    ]


def test_quartile_calendar_uses_strict_thresholds_and_excludes_unlisted_rides(query):
    listed_ride_rows = [
        make_reading(f"2026-04-0{day} 15:00", wait)
        for day, wait in [(1, 10), (2, 20), (3, 19), (3, 20), (4, 60)]
    ]
    observations = [
        *listed_ride_rows,
        make_reading("2026-04-01 15:00", 300, ride=99),
        *plain("2026-04-01", 7, ride=99),
    ]
    expected_bands = [(1, 10, 1), (2, 20, 2), (3, 20, 2), (4, 60, 4)]
    assert query("quartile_calendar", observations=observations) == [
        *[
            (1, date(2026, 4, day), wait, 17.5, 20, 30, band)
            for day, wait, band in expected_bands
        ],
        (9, date(2026, 4, 1), 7, 7, 7, 7, 1),
    ]


def test_seasonality_pools_years_weights_days_equally_and_breaks_ties_by_month(query):
    mondays = [*plain("2025-04-07", 10, 10, 10), *plain("2026-04-06", 30)]
    observations = [*mondays, *plain("2026-03-01", 20), *plain("2026-03-03", 40)]
    assert query("weekday_seasonality", observations=observations) == [
        (9, 3, 2, 1, 40, 1.6, 3),
        (9, 3, 7, 1, 20, 0.8, 1),
        (9, 4, 1, 2, 20, 0.8, 2),
    ]


def test_crowd_trend_uses_calendar_day_windows_and_364_day_lag(query):
    wait_by_day = {
        "2025-04-29": 8,
        "2026-03-31": 90,
        "2026-04-01": 50,
        "2026-04-21": 40,
        "2026-04-22": 10,
        "2026-04-28": 20,
    }
    trend = query(
        "crowd_trend",
        observations=[plain(day, wait)[0] for day, wait in wait_by_day.items()],
    )
    assert trend[-2:] == [
        (9, date(2026, 4, 22), 10, 25, 47.5, 4, None, None),
        (9, date(2026, 4, 28), 20, 15, 30, 4, 8, 2.5),
    ]


def test_day_vs_typical_compares_with_all_prior_readings_of_same_hour(query):
    waits_per_day = [(10, 10), (40,), (20, 0), (5,)]
    observations = [
        row
        for day, waits in enumerate(waits_per_day, 1)
        for row in plain(f"2026-04-0{day} 22:59", *waits)
    ]
    result = query(
        "day_vs_typical", observations=[*observations, *plain("2026-04-01 23:00", 99)]
    )
    assert [row[2:] for row in result] == [
        (22, 10, None, None),
        (22, 40, 10, "Alta"),
        (22, 20, 20, None),
        (22, 5, 20, "Baixa"),
    ]


def test_live_vs_typical_uses_latest_snapshot_and_breaks_ties_by_last_stored(query):
    now = parse_utc("2026-04-10 15:30")
    latest_payload = payload(
        (10, True, 5), (10, True, 20), (11, True, 9), (12, False, 9), (99, True, 9)
    )
    snapshots = [
        (3, 1, parse_utc("2026-04-10 15:00"), payload((12, True, 1))),
        (1, 1, now, "{}"),
        (2, 1, now, latest_payload),
    ]
    history = [
        *[make_reading("2025-01-01 15:59", wait) for wait in (0, 10, 20, 20, 50)],
        make_reading("2025-01-01 16:00", 99),
    ]
    result = query("live_vs_typical", live_snapshots=snapshots, observations=history)
    assert result == [(1, 10, 12, 20, 4, 25, 0.25), (1, 11, 12, 9, 0, None, None)]


def test_land_rollup_uses_ride_list_only_for_curated_parks(query):
    curated_park_rows = [
        make_reading(None, wait, ride=ride)
        for ride, wait in [(11, 10), (11, 10), (99, 40), (None, 5), (12, 0)]
    ]
    assert query(
        "land_rollup",
        observations=[
            *curated_park_rows,
            (9, None, None, 7, None, 5, None, None, None),
        ],
    ) == [
        ("land", 1, "Outros", None, 3, 2, 20, 40),
        ("land", 9, "N/A", None, 1, 1, 5, 5),
        ("park", 1, None, None, 3, 2, 20, 40),
        ("park", 9, None, None, 1, 1, 5, 5),
        ("ride", 1, "Outros", 11, 2, 1, 10, 10),
        ("ride", 1, "Outros", 99, 1, 1, 40, 40),
        ("ride", 9, "N/A", 7, 1, 1, 5, 5),
    ]


def test_previous_rank_can_exceed_top_four_but_requires_consecutive_months(query):
    december_rows = [plain("2025-12-31", 10, name=name)[0] for name in "aDCBA"]
    later_rows = [
        *plain("2026-01-01", 300, 301, name="a"),
        *plain("2026-03-01", 1, name="a"),
    ]
    assert query("busiest_rides_monthly", observations=december_rows + later_rows) == [
        *[
            (9, 2025, 12, position, name, 10, 1, None)
            for position, name in enumerate("ABCD", 1)
        ],
        (9, 2026, 1, 1, "a", 300, 1, 5),
        (9, 2026, 3, 1, "a", 1, 1, None),
    ]


def test_availability_counts_each_reading_once_within_opening_hours(query):
    observations = [
        make_reading("2026-04-10 13:00:00", 5),
        make_reading("2026-04-10 15:00:00", None),
        make_reading("2026-04-10 15:00:00", 5, is_open=None),
        make_reading("2026-04-10 22:00:00", 0),
        make_reading("2026-04-10 22:00:01", 5),
        make_reading("2026-04-11 15:00:00", 0),
        make_reading("2026-05-01 15:00:00", 5, is_open=False),
    ]
    assert query("ride_availability", observations=observations) == [
        (1, 10, 2026, 4, 4, 1, 0.25, 0),
        (1, 10, 2026, 5, 1, 0, 0, 1),
    ]


def test_inferred_operating_hours_require_two_running_rides_per_15_minute_bucket(query):
    ride_times = [
        ("10 12:59", 10),
        ("10 13:00", 11),
        ("10 13:14", 10),
        ("11 02:45", 10),
        ("11 02:59", 99),
        ("12 15:00", 10),
    ]
    observations = [
        make_reading(f"2026-04-{time}", 5, ride=ride) for time, ride in ride_times
    ]
    observations += [
        make_reading("2026-04-11 15:00", wait, ride=ride)
        for ride, wait in [(10, 5), (10, 5), (11, 301)]
    ]
    assert query("infer_operating_hours", observations=observations) == [
        (
            1,
            date(2026, 4, 10),
            True,
            datetime(2026, 4, 10, 10),
            datetime(2026, 4, 11),
            True,
        ),
        (1, date(2026, 4, 11), False, None, None, False),
        (1, date(2026, 4, 12), False, None, None, None),
    ]


def test_spike_requires_both_neighbours_within_30_minutes_and_60_minutes_lower(query):
    def make_series(ride: int, peak_wait: int, last_time: str) -> list[tuple]:
        points = [
            ("2026-04-10 23:30", 10),
            ("2026-04-11", 1),
            ("2026-04-11", peak_wait),
            (f"2026-04-11 {last_time}", 20),
        ]
        return [make_reading(time, wait, ride=ride) for time, wait in points]

    observations = (
        make_series(1, 80, "00:30")
        + make_series(2, 79, "00:30")
        + make_series(3, 99, "00:30:01")
        + make_series(4, 301, "00:01")
    )
    assert query("wait_spikes", observations=observations) == [
        (1, 1, parse_utc("2026-04-11"), 80, 10, 20, False),
        (1, 4, parse_utc("2026-04-11"), 301, 10, 20, True),
    ]


def test_name_history_creates_new_version_when_name_reverts(query):
    names_by_day = {1: ["b", "B"], 9: ["B", "B", "A"], 10: ["b", None, None], 20: ["B"]}
    observations = [
        plain(f"2026-04-{day:02d}", None, name=name)[0]
        for day, names in names_by_day.items()
        for name in names
    ]
    assert query("ride_name_history", observations=observations) == [
        (9, 10, 1, "B", date(2026, 4, 1), date(2026, 4, 10), 2),
        (9, 10, 2, "b", date(2026, 4, 10), date(2026, 4, 20), 1),
        (9, 10, 3, "B", date(2026, 4, 20), None, 1),
    ]


def test_source_overlap_compares_first_row_per_minute_with_null_safe_equality(query):
    day = date(2026, 4, 10)
    minute_waits = [(0, 10), (0, 99), (1, None), (2, None)]
    legacy_rows = [
        ("l", n, 1, "PENDULO", datetime(2026, 4, 10, 12, minute), wait)
        for n, (minute, wait) in enumerate(minute_waits)
    ]
    dump_rows = [
        ("d", minute, 1, 10, "x", wait, None, day, f"12:0{minute}:59")
        for minute, wait in enumerate([14, None, 5, 7])
    ]
    split_rows = [
        ("s", 0, 1, "Pendulo", day, "12:03:00", None),
        ("s", 1, 1, "Pendulo", day, "junk", 1),
    ]
    assert query(
        "source_overlap",
        poll_files=[],
        legacy_export=legacy_rows,
        api_dump=dump_rows,
        split_export=split_rows,
    ) == [
        (1, "api_dump", "split_export", 1, 1, None),
        (1, "legacy_export", "api_dump", 3, 2, 4),
    ]


def test_cleaning_funnel_classifies_each_poll_by_first_matching_rule(query):
    cases = {
        "kept": ("2026-04-10 22:00", 300),
        "negative_wait": ("2026-04-10 13:00", -1),
        "no_calendar": ("2026-04-12 15:00", None),
        "no_time": (None, None),
        "no_wait": ("2026-04-10 15:00", None),
        "outlier": ("2026-04-10 15:00", 301),
        "outside_hours": ("2026-04-10 22:00:00.5", 301),
        "park_closed": ("2026-04-11 23:00", -1),
    }
    polls = [
        *[make_poll(1, *case, file=name) for name, case in cases.items()],
        make_poll(1, None, 5, "unlisted_ride", ride=None),
    ]
    assert query("cleaning_funnel", raw_polls=polls * 2) == [
        (name, name, 2) for name in (*cases, "unlisted_ride")
    ]


def test_local_time_audit_detects_dst_transition_and_fixed_offset_errors(query):
    new_york_rows = [
        make_reading(time, None, park=2)
        for time in ("2026-03-08 06:59", "2026-03-08 07:00", "2026-03-09 03:30")
    ]
    assert query(
        "local_time_audit",
        observations=[*new_york_rows, make_reading("2026-03-09 02:59", 5)],
    ) == [
        (1, date(2026, 3, 8), 1, -180, -180, 0, 0, 0),
        (2, date(2026, 3, 8), 3, -300, -240, 3, 1, 3),
    ]


def test_lineage_compares_dates_with_file_path_as_strings(query):
    march_rows = [
        curated("p/2025/03.csv", day, 5)[0]
        for day in ("2025/03/31", "2025-04-01 00:00:00", "2025-02-30", None)
    ]
    malformed_path_rows = [
        *curated("03.csv", "2025-03-01", 5),
        *curated("p/2025/3.old.csv", "2025-03-01", 5, 5),
    ]
    assert query(
        "curated_file_lineage", curated_waits=march_rows + malformed_path_rows
    ) == [
        ("03.csv", None, "03", 1, 0, date(2025, 3, 1), date(2025, 3, 1), 1),
        ("p/2025/03.csv", "2025", "03", 4, 2, date(2025, 3, 31), date(2025, 4, 1), 1),
        (
            "p/2025/3.old.csv",
            "2025",
            "3.old",
            2,
            0,
            date(2025, 3, 1),
            date(2025, 3, 1),
            2,
        ),
    ]


def test_calendar_cells_start_weeks_on_monday_and_use_nearest_crowd_level(query):
    observations = [
        *plain("2026-03-01", 24),
        *plain("2026-03-02", 24, 25),
        *plain("2026-03-30", 99),
    ]
    cells = query("calendar_cells", observations=observations)
    assert [(*cell[2:5], cell[6]) for cell in cells] == [
        ("Março", 0, "Domingo", "Vazio"),
        ("Março", 1, "Segunda", "Tranquilo"),
        ("Março", 5, "Segunda", "Lotado"),
    ]


def test_open_day_average_includes_listed_rides_at_any_hour_of_open_days(query):
    included_rows = [
        make_reading("2026-04-10 03:00", 10),
        make_reading("2026-04-11 02:59", 11),
    ]
    excluded_rows = [
        make_reading("2026-04-10 15:00", 90, ride=99),
        make_reading("2026-04-11 15:00", 5),
        make_reading("2026-04-12 15:00", 5),
    ]
    assert query("open_day_average", observations=included_rows + excluded_rows) == [
        (1, date(2026, 4, 10), 11, 2)
    ]

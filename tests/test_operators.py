"""Tests for operators, covering edge cases and comparisons with brute-force implementations."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, size, sort_array

from tests.helpers import (
    create_df,
    observations,
    make_poll,
    make_reading,
    rows,
    parse_utc,
    values,
)
from waitlens import schemas
from waitlens.functions.clock import MINUTE, split_local_time, make_local_time
from waitlens.operators import (
    adapters,
    aliases,
    dedupe,
    filters,
    graphs,
    opening_hours,
    rides,
    routing,
    substrings,
)
from waitlens.operators.footprint import BatchFootprint
from waitlens.operators.local_time import (
    localize_observations,
    localize,
    with_fixed_offset,
    with_instant,
)
from waitlens.operators.series import with_lag_and_lead
from waitlens.operators.snapshots import flatten_snapshots, parse_snapshots
from waitlens.operators.substrings import (
    MAX_ENTRIES,
    find_contained_patterns,
    with_contained_entries,
)
from waitlens.quality.rules import audit_substring_rules

ZONES = [
    "America/New_York",
    "America/Sao_Paulo",
    "Australia/Lord_Howe",
    "Asia/Kolkata",
    "Asia/Tehran",
    "Africa/Cairo",
]


@pytest.fixture(scope="module")
def zoned_parks():
    return create_df("park_id long, timezone string", *enumerate(ZONES))


def times_around_dst_transitions() -> list[datetime]:
    """Return every half hour of a year covered by the offset lookup, plus samples from years outside its range."""
    in_range = [
        datetime(2018, 1, 1, 0, 15) + timedelta(minutes=30 * step)
        for step in range(365 * 48)
    ]
    out_of_range = [
        datetime(year, 1, 1) + timedelta(hours=61 * step)
        for year in (1969, 2012, 2037)
        for step in range(144)
    ]
    return in_range + out_of_range


def test_localize_matches_zoneinfo(zoned_parks):
    zones = [*ZONES, "UTC"]
    inputs = [
        (park, time.replace(tzinfo=UTC))
        for park in range(len(zones))
        for time in times_around_dst_transitions()
    ]
    localized_df = localize(
        create_df("park_id long, timestamp_utc timestamp", *inputs), zoned_parks
    )
    result_df = localized_df.select(
        "park_id",
        "timestamp_utc",
        make_local_time("local_date", "time_of_day"),
        "local_hour",
    )
    expected = [
        (park, time, time.astimezone(ZoneInfo(zones[park])).replace(tzinfo=None))
        for park, time in inputs
    ]
    assert rows(result_df) == sorted((*row, row[2].hour) for row in expected)


def test_ambiguous_and_nonexistent_local_times_use_pre_transition_offset(zoned_parks):
    inputs = [
        (park, time)
        for park in range(len(ZONES))
        for time in times_around_dst_transitions()
    ]
    local_date, time_of_day = split_local_time("local")
    local_df = create_df("park_id long, local timestamp_ntz", *inputs)
    local_df = local_df.withColumns(
        {"local_date": local_date, "time_of_day": time_of_day}
    )
    expected = [
        (park, time, time.replace(tzinfo=ZoneInfo(ZONES[park])).astimezone(UTC))
        for park, time in inputs
    ]
    assert rows(
        with_instant(local_df, zoned_parks), "park_id", "local", "timestamp_utc"
    ) == sorted(expected)


def test_fixed_offset_ignores_dst(world):
    summer_df = observations(make_reading("2018-01-15 15:00", 5))
    assert values(localize(summer_df, world.parks), "local_hour") == [13]
    assert values(
        localize(summer_df, with_fixed_offset(world.parks, -3)), "local_hour"
    ) == [12]


def test_wait_range_bounds_are_inclusive():
    df = create_df("wait_time long", (-1,), (0,), (300,), (301,), (None,))
    assert values(filters.filter_wait_range(df), "wait_time") == [0, 300]
    assert values(filters.filter_wait_range(df, low=None), "wait_time") == [-1, 0, 300]


def test_local_day_filters_handle_25_hour_dst_day(world):
    times = [
        "2024-11-03 03:59:59",
        "2024-11-03 04:00",
        "2024-11-04 04:59:59",
        "2024-11-04 05:00",
    ]
    df = localize_observations(
        observations(*[make_reading(time, n, park=2) for n, time in enumerate(times)]),
        world.parks,
    )
    assert values(filters.filter_local_day(df, date(2024, 11, 3)), "wait_time") == [
        1,
        2,
    ]
    assert values(
        filters.filter_today(df, as_of=parse_utc("2024-11-04 02:00")), "wait_time"
    ) == [1, 2]


def test_overlapping_calendar_entries_do_not_duplicate_readings(world):
    entries = [
        (1, True, "10:00:00", "19:00:00"),
        (1, True, "10:00:00", "19:00:00"),
        (1, True, "11:00:00", "12:00:00"),
        (1, True, "20:00:00", "20:30:00"),
        (1, False, "00:00:00", "23:00:00"),
        (2, None, "10:00:00", "19:00:00"),
        (3, True, "10:00", "19:00:00"),
        (4, True, "10:00:00", "02:00:00"),
    ]
    calendar_df = create_df(
        schemas.PARK_CALENDAR,
        *[(9, date(2026, 4, day), *rest) for day, *rest in entries],
    )
    expected_verdicts = {
        "01 09:59:59": "outside_hours",
        "01 10:00:00": None,
        "01 11:30:00": None,
        "01 19:00:00": None,
        "01 19:00:00.5": "outside_hours",
        "01 20:15:00": None,
        "02 12:00:00": "park_closed",
        "03 12:00:00": "outside_hours",
        "04 12:00:00": "outside_hours",
        "05 12:00:00": "no_calendar",
    }
    readings_df = observations(
        *[
            make_reading(f"2026-04-{time}", 5, park=9, name=time)
            for time in expected_verdicts
        ]
    )
    localized_df = localize_observations(readings_df, world.parks)
    result_df = opening_hours.with_calendar_verdict(localized_df, calendar_df)
    assert rows(result_df, "ride_name", "calendar_verdict") == list(
        expected_verdicts.items()
    )
    operating_times = [
        time for time, verdict in expected_verdicts.items() if verdict is None
    ]
    assert (
        values(
            opening_hours.filter_operating_hours(localized_df, calendar_df), "ride_name"
        )
        == operating_times
    )
    open_day_times = [
        time for time in expected_verdicts if time[:2] in ("01", "03", "04")
    ]
    assert (
        values(opening_hours.filter_open_days(localized_df, calendar_df), "ride_name")
        == open_day_times
    )


def test_substring_lookup_rejects_too_many_entries(spark):
    patterns_df = spark.range(MAX_ENTRIES + 1).selectExpr("string(id) AS pattern")
    with pytest.raises(ValueError, match="at most"):
        with_contained_entries(
            create_df("text string"), col("text"), patterns_df, "found"
        )


def test_substring_lookup_matches_brute_force():
    rng = random.Random(3)

    def random_string(max_length: int) -> str:
        return "".join(rng.choices("aaab%.\"'é😀", k=rng.randint(0, max_length)))

    texts = [random_string(30) for _ in range(80)] * 2 + ["", None]
    entries = list(
        enumerate(
            [random_string(4) for _ in range(25)]
            + [text[2:14] for text in texts[:10]]
            + [""]
        )
    )
    texts_df = create_df("n int, text string", *enumerate(texts))
    patterns_df = create_df("rank long, pattern string", *entries)
    matched_df = with_contained_entries(texts_df, col("text"), patterns_df, "found")
    expected = [
        [rank for rank, pattern in entries if text is not None and pattern in text]
        for text in texts
    ]
    assert rows(matched_df, "n", "found.rank") == list(enumerate(expected))


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        ([], []),
        ([(1, None)], []),
        ([(2, "ab"), (2, "ab"), (1, "ab"), (0, "abab!")], [1, 2]),
    ],
)
def test_substring_lookup_handles_empty_null_and_duplicate_entries(entries, expected):
    patterns_df = create_df("rank long, pattern string", *entries)
    matched_df = with_contained_entries(
        create_df("text string", ("abab",)), col("text"), patterns_df, "found"
    )
    assert values(matched_df, "found.rank") == [expected]


def test_substring_index_prunes_candidates_with_common_prefix(spark):
    texts_df = spark.range(300).selectExpr(
        "concat('THE GRAND RIDE ', upper(md5(string(id))), ' PLUS') AS text"
    )
    patterns_df = spark.range(100, 5100).selectExpr(
        "concat('GRAND RIDE ', upper(md5(string(id)))) AS pattern"
    )
    candidate_count = size(
        substrings._lookup_candidate_entries(
            col("text"), *substrings._build_literal_index(patterns_df)
        )
    )
    matched_df = with_contained_entries(texts_df, col("text"), patterns_df, "found")
    [(max_candidates, match_count)] = rows(
        matched_df.agg(
            F.max(candidate_count).alias("met"), F.sum(size("found")).alias("found")
        )
    )
    assert match_count == 200 and max_candidates < 5000 / 40


def test_substring_rule_audit_reports_why_rules_are_unused():
    patterns = ["SKY DROP", "SKY", "SKY TOWER", "DROP", "SKY", "CAROUSEL", "Drop"]
    rules = [
        (rank, "contains", pattern, "Sky Drop")
        for rank, pattern in enumerate(patterns, start=1)
    ]
    names = ["Sky Drop", "Sky Drop", "new sky drop", "Sky Tower", "Other", None]
    readings_df = observations(*[make_reading(None, 5, name=name) for name in names])
    audit_df = audit_substring_rules(
        readings_df,
        create_df(schemas.RIDE_ALIASES, *rules, (0, "exact", "S", "Sky Drop")),
    )
    assert rows(audit_df.drop("pattern", "canonical")) == [
        (1, 2, 3, 2, 3, 1, None, "used"),
        (2, 3, 4, 1, 1, 1, None, "used"),
        (3, 1, 1, 0, 0, 0, 2, "shadowed"),
        (4, 2, 3, 0, 0, 0, None, "outranked"),
        (5, 3, 4, 0, 0, 0, 2, "shadowed"),
        (6, 0, 0, 0, 0, 0, None, "unmatched"),
        (7, 0, 0, 0, 0, 0, None, "not_upper_case"),
    ]


def test_each_alias_type_applies_first_matching_rule(world):
    names = ["Sky Tower", "sky tower", " pendulo\u00a0", "New sky drop", "Other", None]
    df = create_df("n int, name string", *enumerate(names))

    def apply_aliases(operator) -> list:
        return [
            name for _, name in rows(operator(df, world.aliases, "name"), "n", "name")
        ]

    assert apply_aliases(aliases.alias_exact) == ["Sky Drop", *names[1:]]
    assert apply_aliases(aliases.alias_folded) == [*names[:2], "Pêndulo", *names[3:]]
    assert apply_aliases(aliases.alias_contains) == [
        "Sky Ride",
        "Sky Ride",
        names[2],
        "Sky Drop",
        "Other",
        None,
    ]


def test_ride_allowlist_applies_only_to_curated_parks(world):
    df = create_df(
        "park_id long, ride_id long", (1, 10), (1, 99), (1, None), (2, 10), (2, None)
    )
    assert rows(rides.filter_rides(df, world.rides)) == [(1, 10)]
    assert rows(rides.filter_allowed_rides(df, world.rides)) == [
        (1, 10),
        (2, None),
        (2, 10),
    ]
    assert (
        values(rides.enrich_land(df, world.rides), "land") == ["Cove"] + ["Outros"] * 4
    )


def test_id_lookup_is_accent_insensitive_and_case_sensitive(world):
    expected = {
        "Pêndulo": 10,
        "Pendulo": 10,
        "Pe\u0302ndulo": 10,
        "PENDULO": None,
        "Sky Drop": 12,
        None: None,
    }
    df = create_df("park_id long, name string", *[(1, name) for name in expected])
    assert (
        dict(
            rows(
                rides.resolve_ride_id(df, rides.build_ride_dictionary(world.rides)),
                "name",
                "id",
            )
        )
        == expected
    )


def test_learned_dictionary_maps_name_to_most_recently_introduced_id():
    records = [
        ("b", 1, "Drop", 1),
        ("a", 10, "Drop", 2),
        ("a", 9, "Drop", 1),
        ("c", 1, "Drop", None),
    ]
    df = create_df(
        "file_path string, line_no long, name string, id long", *records
    ).withColumn("park_id", lit(1))
    assert rows(rides.learn_ride_dictionary(df), "id", "id_count", "row_count") == [
        (2, 2, 3)
    ]


def test_api_dump_adapter_prefers_utc_timestamp_over_local_time(world):
    dump_df = create_df(
        schemas.API_DUMP,
        (
            "a",
            1,
            1,
            10,
            "Sky Tower",
            5,
            parse_utc("2026-04-11 01:30:00.9"),
            date(2020, 1, 1),
            "08:00",
        ),
        ("a", 2, 1, None, None, 5, None, date(2026, 4, 9), "08:00"),
        ("a", 3, 1, 10, "x", 5, None, None, "n/a"),
    )
    adapted_df = adapters.to_curated_layout(
        adapters.adapt_api_dump(dump_df, world.aliases, world.parks)
    )
    assert rows(adapted_df, "line_no", "name", "data_local", "hora_local") == [
        (1, "Sky Drop", date(2026, 4, 10), "22:30:00"),
        (2, None, date(2026, 4, 9), "08:00:00"),
        (3, "x", None, None),
    ]


def test_files_are_routed_to_highest_priority_matching_park(world):
    names = [
        "FUN_PIER_NORTH_2026-03-10.csv",
        "fun_pier_2026-03-10.csv",
        "oldpier_2026-04-01.csv",
    ]
    names += ["sunbay_fun_pier.csv", "zoo_2026-04-01.csv"]
    files_df = create_df("file_path string", *[(f"sun_bay/{name}",) for name in names])
    routed_df = routing.with_backfill_window(
        routing.route_files_to_parks(files_df, world.parks), world.parks
    )
    assert [
        row[1:]
        for row in rows(routed_df, "file_path", "park_id", "matches", "in_window")
    ] == [
        (2, 2, True),
        (3, 1, False),
        (3, 1, True),
        (3, 2, False),
        (None, 0, False),
    ]
    uncurated_df = routing.route_uncurated_files(files_df, world.parks, world.rides)
    assert rows(uncurated_df, "park_id", "file_name") == [
        (2, names[0].lower()),
        (3, names[1]),
    ]


def test_dedupe_per_minute_keeps_first_poll_in_file_order():
    polls_df = create_df(
        schemas.RAW_POLLS,
        make_poll(1, "2026-04-10 15:35:00", 20, file="b.csv"),
        make_poll(10, "2026-04-10 15:35:10", 25),
        make_poll(9, "2026-04-10 15:35:50", 990),
        make_poll(11, "2026-04-10 15:36:00", None),
        make_poll(12, None, 5),
    )
    deduped_df = dedupe.dedupe_per_minute(polls_df.repartition(3))
    assert rows(deduped_df, "line_no", "wait_time", "removed") == [
        (9, 990, 2),
        (11, None, 0),
    ]
    assert values(dedupe.dedupe_per_minute(deduped_df.drop("removed")), "removed") == [
        0,
        0,
    ]


def test_anti_join_matches_at_second_precision_and_keeps_in_batch_duplicates():
    existing_df = observations(
        *[make_reading("2026-04-10 13:00:00.2", 1)] * 2,
        make_reading("2026-04-10 13:00:01", 1, ride=None),
    )
    incoming_df = observations(
        make_reading("2026-04-10 13:00:00.9", 2),
        *[make_reading("2026-04-10 13:00:01", 3)] * 2,
    )
    assert values(dedupe.anti_join_loaded(incoming_df, existing_df), "wait_time") == [
        3,
        3,
    ]


def test_footprint_keeps_only_affected_park_days_with_or_without_broadcast():
    batch_df = observations(
        make_reading("2026-04-10 00:00", 0),
        make_reading("2026-04-12 23:59:59", 0),
        make_reading(None, 0),
    )
    end_of_day_rows = [
        make_reading(f"2026-04-{day:02d} 23:59:59.9", day) for day in range(9, 14)
    ]
    existing_df = observations(
        *end_of_day_rows, make_reading("2026-04-10 12:00", 99, park=2)
    )
    for broadcast_limit in (10, 1):
        footprint = BatchFootprint.of(batch_df, "timestamp_utc", broadcast_limit)
        assert values(
            footprint.restrict(existing_df, "timestamp_utc"), "wait_time"
        ) == [10, 12]
    assert (
        BatchFootprint.of(observations(), "timestamp_utc")
        .restrict(existing_df, "timestamp_utc")
        .count()
        == 0
    )


def test_missing_arrays_parse_as_empty_and_malformed_payloads_as_null():
    valid = '{"lands": [{"name": "A"}, {"name": "Pra\\u00e7a", "rides": [{"id": 1}, {}]}], "rides": [{"id": 1}]}'
    empty = ['{"error": "busy"}', ' {"lands": null, "rides": []}\n']
    # Synthetic, intentionally malformed responses.
    malformed = [
        None,
        "",
        "null",
        "<html>",
        valid[:-1],
        valid[:-9],
        valid + "}",
        valid + " x",
        valid + valid,
        f"[{valid}]",
    ]
    malformed += [f"{valid},{valid}", valid.replace('"', "'"), "7", '"text"']
    snapshot_rows = [
        (snapshot_id, 1, parse_utc("2026-04-10"), text)
        for snapshot_id, text in enumerate([valid, *empty, *malformed])
    ]
    snapshots_df = create_df(schemas.LIVE_SNAPSHOTS, *snapshot_rows)
    entries = rows(
        flatten_snapshots(snapshots_df), "snapshot_id", "position", "land", "ride_id"
    )
    assert entries == [(0, 1, "Praça", 1), (0, 2, "Praça", None), (0, 3, None, 1)]
    assert values(
        parse_snapshots(snapshots_df).filter("entries IS NOT NULL"), "snapshot_id"
    ) == [0, 1, 2]


def test_lag_and_lead_cross_day_boundaries():
    rng = random.Random(5)
    minutes = sorted(
        {
            1425,
            1455,
            2880,
            *rng.sample(range(1400), 60),
            *rng.sample(range(1456, 4320), 120),
        }
    )
    points = [
        (1, parse_utc("2026-04-10") + timedelta(minutes=minute), minute)
        for minute in minutes
    ]
    result_df = with_lag_and_lead(
        create_df("id int, at timestamp, minute int", *points),
        ["id"],
        "at",
        "minute",
        30 * MINUTE,
    )
    expected = [
        (
            minute,
            prev_minute if minute - prev_minute <= 30 else None,
            next_minute if next_minute - minute <= 30 else None,
        )
        for prev_minute, minute, next_minute in zip(
            [-99, *minutes], minutes, [*minutes[1:], 9999]
        )
    ]
    assert rows(result_df, "minute", "previous_value", "next_value") == expected


def test_connected_components_handle_long_paths_and_large_star_graphs():
    path = random.Random(7).sample(range(100), 60)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(200, 400)],
        (900, 900),
    ]
    nodes_df = create_df(
        "node int, label int",
        *[(node, node) for node in (*path, *range(200, 400), 500, 900, 901)],
    )
    labeled_df = graphs.label_connected_components(
        nodes_df, "label", create_df("a int, b int", *edges)
    )
    components_df = labeled_df.groupBy("label").agg(
        sort_array(collect_list("node")).alias("members")
    )
    assert values(components_df, "members") == [
        sorted(path),
        [*range(200, 400), 500],
        [900],
        [901],
    ]


def test_resolve_chains_follows_long_chains_and_detects_cycles():
    chain_edges = [(node, node + 1) for node in range(37)] + [(37, 37)]
    cycle_edges = [(50, 51), (51, 50), (60, 61), (61, 62), (62, 60), (70, 60)]
    resolved_df = graphs.resolve_chains(
        create_df("source int, target int", *chain_edges, *cycle_edges)
    )
    expected_acyclic = [(node, 37, 37 - node, False) for node in range(37)]
    assert rows(resolved_df) == expected_acyclic + [
        (source, None, None, True) for source, _ in cycle_edges
    ]


def test_pattern_index_matches_brute_force():
    rng = random.Random(0)
    texts, patterns = (
        {
            "".join(rng.choices("ab%.É語😀 ", k=rng.randrange(length_limit)))
            for _ in range(300)
        }
        for length_limit in (25, 6)
    )
    duplicated_texts_df = create_df("text string", *zip([*texts, *texts, None]))
    matches_df = find_contained_patterns(
        duplicated_texts_df, create_df("pattern string", *zip([*patterns, None, ""]))
    )
    assert rows(matches_df, "text", "pattern") == sorted(
        (text, pattern) for text in texts for pattern in patterns if pattern in text
    )

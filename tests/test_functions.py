"""Tests for column functions, covering edge cases and parity with Python's Unicode and calendar rules."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, struct

from tests.helpers import (
    evaluate_expression,
    folded,
    create_df,
    rows,
    unaccented,
    parse_utc,
)
from waitlens.functions import clock, dates, parsing, paths, text, waits

TEXT_FUNCTIONS = [text.fold_name, text.strip_accents, text.title_case, text.upper_case]
SAMPLE_CHARS = (
    "aZ09 -'\t\u00a0\u3000êÇżßẞﬁ™½ǆǅİıŉЙёÅゴコ\u3099ｶﾞ한क\u0941\u05c1\u0301\u0327😀𐐨"
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(SAMPLE_CHARS, max_size=12), min_size=60, max_size=60))
@example([" Balanço ", "zig-zag's 3d", "Floß™", "ΟΔΟΣ ΜΑΣ", "ê" * 900])
def test_text_functions_match_python(names):
    results = evaluate_expression(
        array(*[function("x") for function in TEXT_FUNCTIONS]), "string", names
    )
    assert results == [
        [folded(name), unaccented(name), name.title(), name.upper()] for name in names
    ]


@pytest.mark.parametrize("function", TEXT_FUNCTIONS)
def test_text_functions_propagate_null(function):
    assert evaluate_expression(function("x"), "string", [None]) == [None]


def check(expression, input_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate_expression(expression, input_type, cases))) == cases


def test_parse_integer_preserves_precision_and_allows_only_point_zero_suffix():
    valid = {
        "7": 7,
        "-5": -5,
        "007": 7,
        "41443.0": 41443,
        "9223372036854775807.0": 2**63 - 1,
    }
    invalid = [
        None,
        "",
        " 7",
        "7\n",
        "+7",
        "7.",
        "7.00",
        "7.5",
        "1e3",
        "٧",
        "9223372036854775808",
    ]
    check(parsing.parse_integer("x"), "string", valid | dict.fromkeys(invalid))
    check(parsing.coerce_id("x"), "string", {"12.0": 12, "?": 0, None: 0})


def test_parse_flag_accepts_only_true_or_false():
    check(
        parsing.parse_flag("x"),
        "string",
        {"TRUE": True, "fAlse": False, "1": None, "t": None, " true": None},
    )


def test_parse_date_requires_valid_zero_padded_dates():
    valid = dict.fromkeys(
        ["2024-02-29", "2024/02/29", "2024/02/29 00:00:00"], date(2024, 2, 29)
    )
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-2-9",
        "2024-02/29",
        "2024-02-29 10:00:00",
        "0000-01-01",
        "2024-02-29 ",
    ]
    check(parsing.parse_date("x"), "string", valid | dict.fromkeys(invalid))


def test_time_of_day_round_trips():
    invalid = dict.fromkeys(
        [None, "24:00", "9:30", "13:60", "13:25:60", "13:25:00.5", "13h25"]
    )
    lenient = clock.format_time_of_day(parsing.parse_time_of_day("x"))
    check(
        lenient,
        "string",
        {"13:25": "13:25:00", "00:00:00": "00:00:00", "23:59:59": "23:59:59"} | invalid,
    )
    strict = clock.format_time_of_day(
        parsing.parse_time_of_day("x", require_seconds=True), seconds=False
    )
    check(strict, "string", {"13:25": None, "13:25:59": "13:25"})


def test_instants_are_parsed_as_utc():
    cases = {
        "2025-02-20T13:48:00": parse_utc("2025-02-20 13:48"),
        "2025-02-20 13:48:00.25Z": parse_utc("2025-02-20 13:48:00.25"),
        "2025-02-20T13:48:00.1234569+00:00": parse_utc("2025-02-20 13:48:00.123456"),
    }
    invalid = [
        "2025-02-20T13:48:00+01:00",
        "2025-02-30T13:48:00",
        "2025-02-20T24:00:00",
        "2025-02-20T13:48",
        "2025-02-20",
    ]
    check(parsing.parse_instant("x"), "string", cases | dict.fromkeys(invalid))


def test_local_time_is_preserved_in_session_timezone_dst_gap():
    combined = parsing.combine_date_time(lit("2025/10/05"), "x")
    check(combined, "string", {"02:15": datetime(2025, 10, 5, 2, 15), None: None})
    day, time_of_day = clock.split_local_time("x")
    cases = {
        datetime(2025, 10, 5, 2, 15, 7, 900_000): datetime(2025, 10, 5, 2, 15, 7),
        None: None,
    }
    check(clock.make_local_time(day, time_of_day), "timestamp_ntz", cases)


def test_instants_in_dst_overlap_map_to_same_local_time():
    cases = dict.fromkeys(
        [parse_utc("2024-11-03 05:30"), parse_utc("2024-11-03 06:30")],
        datetime(2024, 11, 3, 1, 30),
    )
    check(clock.to_local_time("x", lit("America/New_York")), "timestamp", cases)


def test_timestamps_are_floored_before_and_after_epoch():
    post_epoch = parse_utc("2026-01-01 15:35:59.9")
    pre_epoch = parse_utc("1969-12-31 23:59:59.5")
    floor_cases = {
        post_epoch: parse_utc("2026-01-01 15:35"),
        pre_epoch: parse_utc("1969-12-31 23:59"),
    }
    check(clock.floor_timestamp("x", clock.MINUTE), "timestamp", floor_cases)
    check(
        clock.utc_date("x"),
        "timestamp",
        {post_epoch: date(2026, 1, 1), pre_epoch: date(1969, 12, 31)},
    )
    check(
        clock.shift_fixed_offset("x", -3),
        "timestamp",
        {post_epoch: post_epoch - timedelta(hours=3)},
    )


def test_week_numbers_match_python_over_full_calendar_cycle():
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(29 * 366)]

    def get_expected_weeks(day: date) -> list[int]:
        iso_week = day.isocalendar().week
        week_of_month = next(
            index
            for index, week in enumerate(calendar.monthcalendar(day.year, day.month))
            if day.day in week
        )
        return [
            0 if day.month == 1 and iso_week > 50 else iso_week,
            int(day.strftime("%W")),
            week_of_month,
        ]

    weeks = array(
        dates.iso_week_adjusted("x"), dates.monday_week("x"), dates.week_of_month("x")
    )
    assert evaluate_expression(weeks, "date", days) == [
        get_expected_weeks(day) for day in days
    ]


def test_rounding_modes_differ_only_on_ties():
    means = [22.5, 23.5, -0.5, -2.5, 0.49, 22.51, None]
    assert evaluate_expression(waits.round_wait("x"), "double", means) == [
        23,
        24,
        -1,
        -3,
        0,
        23,
        None,
    ]
    assert evaluate_expression(waits.round_wait("x", "half_even"), "double", means) == [
        22,
        24,
        0,
        -2,
        0,
        23,
        None,
    ]


def test_open_policies_and_status_labels():
    cases = [(True, 0), (False, 10), (None, 10), (True, None), (True, -5), (True, 25)]
    df = create_df(
        "position int, is_open boolean, wait_time long",
        *[(n, *case) for n, case in enumerate(cases)],
    )

    def evaluate(expression) -> list:
        return [value for _, value in rows(df.select("position", expression))]

    assert evaluate(waits.derive_open_flag("zero_closes")) == [
        False,
        False,
        None,
        True,
        True,
        True,
    ]
    assert evaluate(waits.derive_open_flag("from_wait")) == [
        False,
        True,
        True,
        False,
        False,
        True,
    ]
    assert evaluate(waits.derive_open_flag("non_negative")) == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    assert evaluate(waits.is_running()) == [False] * 5 + [True]
    assert evaluate(waits.ride_status()) == ["Fechado"] * 4 + ["-5 min", "25 min"]


def test_unknown_options_raise_value_error():
    with pytest.raises(ValueError, match="rounding"):
        waits.round_wait("x", "down")
    with pytest.raises(ValueError, match="policy"):
        waits.derive_open_flag("never")


def test_crowd_level_bucket_boundaries():
    cases = {
        5: "Vazio",
        24: "Vazio",
        25: "Tranquilo",
        35: "Médio",
        54: "Movimentado",
        55: "Lotado",
        None: None,
    }
    check(waits.crowd_level("x"), "long", cases)


def test_lower_file_name_handles_non_ascii_characters():
    check(
        paths.lower_file_name("x"),
        "string",
        {"Ê/FUN_Pier.CSV": "fun_pier.csv", "a/FORÊT_Я.csv": "forêt_я.csv"},
    )


def test_extracts_path_components():
    parts = struct(
        paths.folder_name("x"),
        paths.file_stem("x"),
        paths.file_slug("x"),
        paths.file_date("x"),
    )
    results = evaluate_expression(
        parts,
        "string",
        ["a/2026/fun_pier_2026-04-01.csv", "x_2026-02-30.csv", "a/03.csv.bak", "a.b/c"],
    )
    assert [tuple(row.values()) for row in results] == [
        ("2026", "fun_pier_2026-04-01", "fun_pier", date(2026, 4, 1)),
        (None, "x_2026-02-30", "x", None),
        ("a", "03.csv", None, None),
        ("a.b", "c", None, None),
    ]


def test_case_mapping_ignores_jvm_default_locale(spark):
    mapped = array(
        *[
            function("x")
            for function in (
                text.fold_name,
                text.upper_case,
                text.lower_case,
                text.title_case,
            )
        ]
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert evaluate_expression(mapped, "string", ["Spin II", "ícy iéI"]) == [
            ["SPIN II", "SPIN II", "spin ii", "Spin Ii"],
            ["ICY IEI", "ÍCY IÉI", "ícy iéi", "Ícy Iéi"],
        ]
    finally:
        locale.setDefault(original_locale)

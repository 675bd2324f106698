"""Tests for detecting verbatim and reparameterised leaks of synthetic benchmark questions."""

from __future__ import annotations

import random

from tests.helpers import create_df, rows, values
from tests.llm.brute_force import count_leaked_words
from tests.llm.helpers import DOCUMENT_SCHEMA, collect_by_id, documents, generate_text
from waitlens.llm.decontamination import (
    audit_benchmark,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    find_window_matches,
)

_QUESTION_TEMPLATE = "{} walks {} every morning while {} rests at home, and later {} gives the map to {} before {} leaves town"
_BENCHMARK_ITEM = _QUESTION_TEMPLATE.format(
    "Alice", "3 km", "Bob", "Alice", "Bob", "Alice"
)


def _make_benchmark(*texts: str | None):
    return create_df("item_id bigint, text string", *enumerate(texts))


def test_detects_consistent_substitutions_of_names_numbers_and_units():
    cases = [
        (_BENCHMARK_ITEM, True, False),
        (_BENCHMARK_ITEM.upper().replace(" ", " —\n"), True, False),
        (_BENCHMARK_ITEM.lower(), True, False),
        (
            _QUESTION_TEMPLATE.format(
                "Émile", "12.5 miles", "Zoë", "Émile", "Zoë", "Émile"
            ),
            True,
            True,
        ),
        (
            _QUESTION_TEMPLATE.format(
                "Bob", "seven meters", "Alice", "Bob", "Alice", "Bob"
            ),
            True,
            True,
        ),
        (
            _QUESTION_TEMPLATE.format("Ann", "4 km", "Ben", "Cid", "Dan", "Eve"),
            False,
            False,
        ),
        (" ".join(_BENCHMARK_ITEM.split()[:10]), False, False),
        (" ".join(_BENCHMARK_ITEM.split()[:13]), True, False),
        ("", False, False),
    ]
    docs = documents(
        *[
            f"{generate_text(i, 24)} {text} {generate_text(-i, 24).lower()}"
            for i, (text, *_) in enumerate(cases)
        ]
    )
    flagged_df = flag_contaminated(
        docs, find_leaks(docs, _make_benchmark(_BENCHMARK_ITEM))
    )
    assert collect_by_id(flagged_df, "contaminated", "reparameterised") == {
        i: case[1:] for i, case in enumerate(cases)
    }


def test_units_must_share_a_dimension_and_number_only_items_must_match_verbatim():
    template = "the rope measures {} when fully stretched"
    numbers = " ".join(map(str, range(20)))
    docs = documents(
        template.format("9 feet"),
        template.format("9 hours"),
        numbers[::-1],
        numbers,
        "and so it is",
    )
    leaks_df = find_leaks(
        docs,
        _make_benchmark(template.format("2 meters"), numbers, "so it is", None, ""),
    )
    assert rows(leaks_df, "doc_id", "item_id", "coverage") == [(0, 0, 1.0), (3, 1, 1.0)]


def test_reports_spans_of_leaks_at_end_of_long_text():
    first_item = generate_text(1, 24)
    second_item = generate_text(2, 24)
    docs = documents(f"{generate_text(9, 30_000)} {second_item} {first_item}")
    leaks_df = find_leaks(docs, _make_benchmark(first_item, second_item))
    assert rows(leaks_df, "item_id", "first_word", "last_word") == [
        (0, 30_024, 30_047),
        (1, 30_000, 30_023),
    ]
    assert rows(
        flag_contaminated(docs, leaks_df), "n_items", "item_id", "matched_words"
    ) == [(2, 0, 24)]


def test_drops_only_contaminated_rows_when_ids_are_null_or_duplicated():
    records = [
        (None, _BENCHMARK_ITEM),
        (None, "clean"),
        (1, _BENCHMARK_ITEM),
        (1, _BENCHMARK_ITEM),
        (1, "also clean"),
        (2, None),
    ]
    docs = create_df(DOCUMENT_SCHEMA, *[(*record, None, None) for record in records])
    assert values(
        drop_contaminated(docs, find_leaks(docs, _make_benchmark(_BENCHMARK_ITEM))),
        "text",
    ) == [None, "also clean", "clean"]
    assert drop_contaminated(docs, find_leaks(docs, _make_benchmark())).count() == len(
        records
    )


def test_detects_slot_heavy_question_only_with_consistent_substitutions():
    # The questions are synthetic.
    template = (
        "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?"
    )
    item = template.format("Alice", 5, 30, "Bob", 8, 45)
    item_with_repeats = template.format("Alice", 5, 30, "Alice", 5, 30)
    leaks_df = find_leaks(
        documents(template.format("Maria", 7, 40, "Sam", 9, 50)),
        _make_benchmark(item, item_with_repeats),
    )
    assert rows(leaks_df, "item_id", "matched_words", "reparameterised") == [
        (0, 18, True)
    ]


def test_long_number_sequences_match_in_questions_but_not_in_tables():
    # The questions and tables are synthetic.
    templates = ["What is the mean of {}", "{} are to be sorted", "total {} sum"]
    item_numbers, doc_numbers = (
        " ".join(map(str, range(start, start + 20))) for start in (0, 100)
    )
    docs = documents(
        *[
            f"see here {template.format(doc_numbers)} and so on"
            for template in templates
        ],
        doc_numbers,
    )
    leaks_df = find_leaks(
        docs,
        _make_benchmark(*[template.format(item_numbers) for template in templates]),
    )
    assert rows(leaks_df, "doc_id", "item_id", "coverage", "first_word") == [
        (0, 0, 1.0, 2),
        (1, 1, 1.0, 2),
    ]


def test_spelled_out_numbers_and_unit_variants_are_single_slots():
    template = (
        "Alice runs {} in {} and Bob then drives on at {} all day. Who is faster?"
    )
    substitutions = [
        ("700 m", "forty minutes", "60 mph"),
        ("700m", "twenty-five seconds", "90 km/h"),
        ("two hundred and thirteen feet", "1 second", "nineteen miles per hour"),
        ("3 million millimetres", "one thousand ninety nine h", "5 m/s"),
    ]
    docs = documents(
        *[template.format(*slot_values) for slot_values in substitutions],
        template.format("700 g", "forty kg", "m m"),
    )
    leaks_df = find_leaks(
        docs, _make_benchmark(template.format("5 km", "30 minutes", "12 knots"))
    )
    assert rows(leaks_df, "doc_id", "coverage", "reparameterised") == [
        (i, 1.0, True) for i in range(len(substitutions))
    ]


def test_instruction_shared_by_all_items_causes_no_leak_or_join_fan_out():
    instruction = "Read the following passage with care and then answer the question about it in one short sentence."
    questions = [generate_text(i, 48) for i in range(300)]
    addition_items = [
        f"{instruction} How much is {i} plus {i + 7} if you add them up?"
        for i in range(100)
    ]
    benchmark_df = _make_benchmark(
        *[f"{instruction} {question}" for question in questions], *addition_items
    )
    texts_with_instruction = [
        f"{generate_text(1000 + i, 24)} {instruction} zzz {generate_text(2000 + i, 24)}"
        for i in range(300)
    ]
    assert find_window_matches(
        documents(*texts_with_instruction), benchmark_df
    ).isEmpty()
    leaks_df = find_leaks(
        documents(
            f"{instruction} {questions[7]}", questions[8], *texts_with_instruction
        ),
        benchmark_df,
    )
    assert rows(leaks_df, "doc_id", "item_id", "matched_words") == [
        (0, 7, 65),
        (1, 8, 48),
    ]


def test_detects_full_copy_of_item_without_distinctive_window():
    extended_items = [f"{_BENCHMARK_ITEM} {generate_text(i, 24)}" for i in range(9)]
    reparameterised_item = _QUESTION_TEMPLATE.format(
        "Ann", "4 km", "Ben", "Ann", "Ben", "Ann"
    )
    docs = documents(
        f"see {_BENCHMARK_ITEM.lower()} zzz",
        f"see {reparameterised_item} zzz",
        " ".join(_BENCHMARK_ITEM.split()[:15]),
    )
    assert rows(
        find_leaks(docs, _make_benchmark(_BENCHMARK_ITEM, *extended_items)),
        "doc_id",
        "item_id",
    ) == [(0, 0), (1, 0)]
    assert values(
        audit_benchmark(_make_benchmark(_BENCHMARK_ITEM, *extended_items)), "search"
    ) == [*["in_part"] * 9, "nearly_whole"]


def test_short_items_are_matched_verbatim_and_reported(caplog):
    benchmark_df = _make_benchmark("Who wrote Moby Dick?", "Yes indeed", "?", None)
    docs = documents(
        "Quiz: who wrote Moby Dick? Guess.",
        "Who wrote Jane Eyre?",
        "yes, indeed!",
        "Yes indeed it is",
    )
    assert rows(find_leaks(docs, benchmark_df), "doc_id", "item_id") == [(0, 0), (2, 1)]
    assert "1 benchmark items are so short" in caplog.text
    expected_audit = [
        (0, 4, "verbatim"),
        (1, 2, "whole_text"),
        (2, 0, "never"),
        (3, 0, "never"),
    ]
    assert rows(audit_benchmark(benchmark_df)) == expected_audit


def test_find_leaks_matches_brute_force_reference():
    rng = random.Random(5)
    slot_groups = [
        ["3", "14", "15", "92"],
        ["Ada", "Bo", "Cy", "Di"],
        ["miles", "feet", "yards"],
    ]
    group_by_word = {word: group for group in slot_groups for word in group}
    vocabulary = [
        *group_by_word,
        *[f"word{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"],
    ]
    items = [rng.choices(vocabulary, k=rng.randint(5, 30)) for _ in range(25)]
    texts = []
    for _ in range(150):
        substitutions = {
            word: rng.choice(group)
            for word, group in group_by_word.items()
            if rng.random() < 0.5
        }
        mutated_item = [
            substitutions.get(word, word)
            for word in rng.choice(items)[rng.choice([0, 0, 3]) :]
        ]
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(mutated_item))
            filler_words = ["other"] * rng.randint(1, 2)
            mutated_item[i : i + 1] = (
                [rng.choice(group_by_word[mutated_item[i]])]
                if mutated_item[i] in group_by_word
                else filler_words
            )
        texts.append(["before", *mutated_item, "behind"])
    slot_types = {
        word: slot_groups.index(group) for word, group in group_by_word.items()
    }
    expected = [
        (doc_id, item_id, n_matched)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (n_matched := count_leaked_words(text, item, slot_types))
    ]
    leaks_df = find_leaks(
        documents(*map(" ".join, texts)), _make_benchmark(*map(" ".join, items))
    )
    assert rows(leaks_df, "doc_id", "item_id", "matched_words") == expected
    assert 30 < len(expected) < 120

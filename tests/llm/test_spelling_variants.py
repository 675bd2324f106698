"""Test spelling variant grouping against brute-force edit enumeration, using synthetic words and misspellings."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.helpers import create_df, rows
from tests.llm.brute_force import single_edit_variants, variant_groups
from tests.llm.helpers import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, documents
from waitlens.llm.spelling_variants import group_variants, extract_word_occurrences
from waitlens.llm.variable_grams import (
    GramIndexConfig,
    max_affected_grams,
    find_candidate_pairs,
    decompose,
    build_gram_dictionary,
)


def _make_words_df(*words: str | None):
    return create_df("word string", *[(word,) for word in words])


def _random_counts(seed: int) -> dict[str, int]:
    rng, counts = random.Random(seed), {}
    for _ in range(500):
        word = "".join(rng.choices("aaabbé語😀", k=rng.randint(2, 18)))
        variants = rng.sample(sorted(single_edit_variants(word, set("abé語😀"))), 3)
        counts |= {
            spelling: rng.choice([1, 1, 3, 9, 27])
            for spelling in [word, *variants]
            if len(spelling) > 1
        }
    return counts


def test_frequent_grams_are_extended():
    words_df = _make_words_df("banana", "bandana", "cabana", "xyz")
    dictionary = build_gram_dictionary(words_df, GramIndexConfig(frequency=3))
    assert dictionary == {"a": 9, "n": 5, "an": 5, "na": 4, "ana": 4}
    assert decompose("bananax", dictionary, 8) == [
        "b",
        "anan",
        "nan",
        "anax",
        "nax",
        "ax",
        "x",
    ]
    assert decompose("bananax", dictionary, 2) == [
        "b",
        "an",
        "na",
        "an",
        "na",
        "ax",
        "x",
    ]
    assert build_gram_dictionary(
        words_df, GramIndexConfig(frequency=3, dictionary_size=4)
    ) == {"a": 9}


def test_max_affected_grams_bounds_grams_removed_by_a_single_edit():
    words = list(_random_counts(0))
    dictionary = build_gram_dictionary(
        _make_words_df(*words), GramIndexConfig(frequency=20)
    )
    for word in words[:200]:
        grams = decompose(word, dictionary, 5)
        removed_grams = [
            set(grams) - set(decompose(variant, dictionary, 5))
            for variant in single_edit_variants(word, set("abz"))
        ]
        assert max(map(len, removed_grams)) <= max_affected_grams(grams) <= 5


@pytest.mark.parametrize(
    "index",
    [
        GramIndexConfig(),
        GramIndexConfig(frequency=1, crowd=3),
        GramIndexConfig(longest=3, dictionary_size=0, crowd=0),
    ],
)
def test_groups_match_brute_force_for_any_index_config(index):
    counts = _random_counts(index.crowd)
    occurrences_df = _make_words_df(
        *[word for word, count in counts.items() for _ in range(count)], None
    )
    grouped_df = group_variants(
        occurrences_df, min_length=2, min_count=1, ratio=3, index=index
    )
    assert rows(grouped_df) == variant_groups(counts, ratio=3)


def test_word_forms_tie_breaks_and_roots_match_known_values():
    counts = {
        "Weather": 200,
        "weathex": 20,
        "weathexs": 2,
        "leather": 200,
        "feather": 20,
        "heather": 21,
        "wEatherÉ": 1,
    }
    text = " ".join(
        f"{word}, short" for word, count in counts.items() for _ in range(count)
    )
    assert rows(group_variants(extract_word_occurrences(documents(text)))) == [
        ("feather", "leather", "leather", 20, 3, 200),
        ("heather", None, "heather", 21, 3, None),
        ("leather", None, "leather", 200, 3, None),
        ("weather", None, "weather", 200, 4, None),
        ("weathex", "weather", "weather", 20, 2, 200),
        ("weathexs", "weathex", "weather", 2, 1, 20),
    ]


def test_oversized_posting_list_is_not_self_joined():
    # Each word shares one half with 255 others, but no two words are within one edit of each other.
    halves = [
        "".join(letter * 2 for letter in letters)
        for letters in product("abcd", repeat=4)
    ]
    words_df = _make_words_df(
        *[left + right for left in halves[:60] for right in halves]
    )
    assert (
        find_candidate_pairs(words_df, GramIndexConfig(crowd=8)).count()
        < words_df.count()
    )


def test_handles_edge_case_rows_very_long_words_and_empty_tables():
    long_word = "ab" * 10_000
    long_word_rows = [(None, f"{long_word}É {long_word}é", None, None)] * 2
    docs = create_df(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS, *long_word_rows).withColumns(
        {name: lit("mine") for name in ("word", "n", "form")}
    )
    grouped_df = group_variants(
        extract_word_occurrences(docs).withColumns(
            {name: lit("mine") for name in ("n", "other")}
        )
    )
    assert rows(grouped_df, "word", "n", "n_near") == [
        (f"{long_word}É", 2, 1),
        (f"{long_word}é", 2, 1),
    ]
    assert (
        rows(group_variants(extract_word_occurrences(create_df(DOCUMENT_SCHEMA)))) == []
    )

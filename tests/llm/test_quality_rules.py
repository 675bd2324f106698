"""Test base quality counts against a brute-force reference, and the divergence rule on synthetic languages."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col, lit

from tests.helpers import evaluate_expression, create_df, rows
from tests.llm.brute_force import base_counts
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from waitlens.llm.quality_rules import (
    apply_quality_rules,
    build_reference_profiles,
    jensen_shannon_distance,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _reverse_each_word(text: str) -> str:
    return " ".join(word[::-1] for word in text.split())


@pytest.fixture(scope="module")
def references():
    corpus = [(n, generate_text(n), "en", "web") for n in range(40)]
    corpus += [
        (n, _reverse_each_word(generate_text(n)), "ne", "web") for n in range(40)
    ]
    junk_rows = [(n, "### " * 500, "en", "web") for n in range(8)]
    return build_reference_profiles(
        create_df(
            DOCUMENT_SCHEMA,
            *corpus,
            *junk_rows,
            (0, generate_text(0), "tiny", "web"),
            (0, generate_text(0), None, "web"),
        )
    )


def test_base_counts_match_brute_force(references):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "a ", "\n", "é#\t", " "], k=rng.randrange(80)))
        for _ in range(150)
    ]
    filler_words = [f"w{n}" for n in range(40)]
    boundary_texts = [
        " ".join(["a b c d e", *filler_words[:count], "a b c d e"])
        for count in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        *boundary_texts,
        "x\r\nx\nx\n \n ",
        "z " * 6,
    ]
    texts += ["a b c\x85 \U0001f3a2 d\x00 e " * 2]
    texts += [generate_text(1, length) for length in (9, 10, 20_000)]
    actual = collect_by_id(
        apply_quality_rules(documents(*texts), references), *BASE_COLUMNS
    )
    assert actual == {doc_id: base_counts(text) for doc_id, text in enumerate(texts)}


def test_hash_collisions_are_not_counted_as_repeats(references):
    # This many word windows produce about ten 32-bit hash collisions by chance.
    text = " ".join(f"word{n}" for n in range(300_000))
    assert collect_by_id(
        apply_quality_rules(documents(text), references), "n_repeat_words"
    ) == {0: 0}


def test_jensen_shannon_distance_matches_known_values():
    distances = evaluate_expression(
        jensen_shannon_distance(col("x"), lit([4, 0])),
        "array<bigint>",
        [[7, 0], [0, 1], [1, 1], [0, 0], None],
    )
    assert distances[:3] == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    assert distances[3:] == [None, None]


def test_reference_profiles_exclude_small_languages_and_junk_documents(references):
    common_words_by_lang = dict(rows(references.languages, "lang", "common_words"))
    assert {lang: words[0] for lang, words in common_words_by_lang.items()} == {
        "en": "the",
        "ne": "eht",
    }
    assert all(word.isalpha() for word in common_words_by_lang["en"])


def test_common_word_counts_are_exact_for_any_word_length():
    texts = {
        "short": generate_text(1, 3000),
        "long": " ".join(word * 3 for word in generate_text(2, 3000).split()),
        "tied": "a a a b b b zz zz middle middle once",
        "few": "longer longer a 12345 12345 12345",
        "no letters": "1 2 333333",
    }
    docs = create_df(
        DOCUMENT_SCHEMA, *[(0, text, lang, "web") for lang, text in texts.items()]
    )
    languages_df = build_reference_profiles(docs, common_words=3, min_words=1).languages
    expected = []
    for lang, text in sorted(texts.items()):
        top_words = Counter(sorted(filter(str.isalpha, text.split()))).most_common(3)
        counts = [count for _, count in top_words]
        expected.append(
            (
                lang,
                [word for word, _ in top_words],
                [*counts, len(text.split()) - sum(counts)],
            )
        )
    assert rows(languages_df, "lang", "common_words", "usual_words") == expected


def test_documents_diverging_from_language_profile_are_rejected_unless_too_short(
    references,
):
    text = generate_text(100, 600)
    cases = {
        "usual": (text, "en", True),
        "usual in another language": (_reverse_each_word(text), "ne", True),
        "wrong language": (_reverse_each_word(text), "en", False),
        "no common words": (
            " ".join(word for word in text.split() if len(word) > 4),
            "en",
            False,
        ),
        "symbols": (text.replace("ba", "#$"), "en", False),
        "short": (generate_text(100, 15).upper(), "en", True),
        "no language": (text, None, True),
        "no reference": (_reverse_each_word(text), "tiny", True),
        "shouting without a language": (text.upper(), None, False),
    }
    docs = create_df(
        "doc_id string, text string, lang string",
        *[(name, *case[:2]) for name, case in cases.items()],
    )
    actual = collect_by_id(apply_quality_rules(docs, references), "base_failed", "kept")
    assert actual == {name: (False, case[2]) for name, case in cases.items()}


def test_class_and_word_distances_match_brute_force(references):
    def js_distance(left: list[int], right: list[int]) -> float:
        pairs = [
            (left_count / sum(left), right_count / sum(right))
            for left_count, right_count in zip(left, right, strict=True)
        ]
        return math.sqrt(
            sum(
                prob * math.log2(2 * prob / sum(pair))
                for pair in pairs
                for prob in pair
                if prob
            )
            / 2
        )

    class_patterns = [
        r"[\p{Ll}\p{Lo}\p{M}]",
        r"[ \t-\r]",
        r"\p{Lu}",
        r"\p{N}",
        "[.,;:]",
        "[!?]",
        "[#*$%&|<>]",
    ]
    rng = random.Random(0)
    english_profile = references.languages.filter("lang = 'en'").first()
    replacements = ["É", "語", "½7", "?!", "\n", "😀", "$"]
    texts = [
        generate_text(n).replace(rng.choice("aeo ."), rng.choice(replacements))
        for n in range(40)
    ]
    actual = collect_by_id(
        apply_quality_rules(documents(*texts), references),
        "class_distance",
        "word_distance",
    )
    for doc_id, text in enumerate(texts):
        class_counts = [len(regex.findall(pattern, text)) for pattern in class_patterns]
        word_counts = list(map(text.split().count, english_profile.common_words))
        expected = (
            js_distance(
                [*class_counts, len(text) - sum(class_counts)],
                english_profile.usual_classes,
            ),
            js_distance(
                [*word_counts, len(text.split()) - sum(word_counts)],
                english_profile.usual_words,
            ),
        )
        assert actual[doc_id] == pytest.approx(expected)


def test_every_language_has_a_reference_profile_at_high_cardinality():
    corpus_df = create_df(
        DOCUMENT_SCHEMA,
        *[(n, generate_text(0), f"lang-{n}", "web") for n in range(1200)],
    )
    junk_df = corpus_df.withColumn(
        "text", lit(_reverse_each_word(generate_text(1, 240)))
    )
    assert set(
        rows(
            apply_quality_rules(
                junk_df, build_reference_profiles(corpus_df, min_words=100)
            ),
            "base_failed",
            "kept",
        )
    ) == {(False, False)}

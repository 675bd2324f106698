"""Test line template mining and boilerplate removal on synthetic pages."""

from __future__ import annotations

import random

from tests.helpers import rows
from tests.llm.brute_force import remove_boilerplate
from tests.llm.helpers import collect_by_id, documents, generate_text
from waitlens.llm import line_templates
from waitlens.llm.documents import settle
from waitlens.llm.line_templates import (
    TemplateRule,
    drop_recurring_lines,
    find_recurring_lines,
)


def test_variable_fields_become_wildcards_and_matching_lines_are_dropped():
    names = ["ann", "ann", "ann", "bo", "cy"]
    bodies = [
        f"{generate_text(n, 30)}\r\n\n  {generate_text(-n - 1, 9)}\n" for n in range(5)
    ]
    pages = [
        f"Page {n} of 90\nPosted by {name} in the general forum\n{body}\n"
        f"Posted by mail and sealed\twith  {'x' * (n + 1)}"
        for n, (name, body) in enumerate(zip(names, bodies))
    ]
    unmatched_line = "Posted by someone who writes quite differently"
    docs = documents(*pages, unmatched_line, "Page 7 of 8", None, "")
    recurring = find_recurring_lines(docs)
    assert rows(recurring.templates, "template", "n_texts") == [
        ("Page <*> of <*>", 6),
        ("Posted by <*> in the general forum", 5),
        ("Posted by mail and sealed with <*>", 5),
    ]
    expected = [
        *[(body, 7, 3) for body in bodies],
        (unmatched_line, 1, 0),
        ("", 1, 1),
        (None, 0, 0),
        ("", 0, 0),
    ]
    assert collect_by_id(
        drop_recurring_lines(docs, recurring), "text", "n_lines", "n_dropped"
    ) == dict(enumerate(expected))


def test_ignores_duplicate_texts_repeats_within_text_numeric_lines_and_short_sentences():
    texts = [
        *[generate_text(1)] * 5,
        "again and again\n" * 5,
        *[f"seen in just two\n{generate_text(n)}" for n in (2, 3)],
        *[
            f"{n} {n * n} {n**3}\nIt was very {word}"
            for n, word in enumerate(["cold", "late", "dark", "odd"])
        ],
    ]
    assert rows(find_recurring_lines(documents(*texts)).lines) == []


def test_drops_only_boilerplate_from_skewed_leaf():
    unique_lines = [
        f"The story {' '.join(f'{chr(0x4E00 + n)}{letter}' for letter in 'abcdef')}"
        for n in range(600)
    ]
    docs = documents(
        *[
            f"{line}\nThe story continues after this message from {line[-2:]}"
            for line in unique_lines
        ]
    )
    assert collect_by_id(
        drop_recurring_lines(docs, find_recurring_lines(docs)), "text"
    ) == dict(enumerate(unique_lines))


def test_passage_or_template_in_exactly_two_texts_is_dropped_from_both():
    passage = generate_text(1, 60)
    bodies = [f"{generate_text(n, 20)}\nThank you very much" for n in (2, 3)]
    pages = [
        f"{passage}\n{body}\nSent by {name} from a small phone at {hour}\nAll rights are hereby reserved"
        for name, hour, body in zip(["Ann", "Bo"], [9, 17], bodies)
    ]
    docs = documents(*pages)
    recurring = find_recurring_lines(docs)
    assert set(rows(recurring.templates, "template", "n_texts")) == {
        (passage, 2),
        ("Sent by <*> from a small phone at <*>", 2),
        ("All rights are hereby reserved", 2),
    }
    assert collect_by_id(drop_recurring_lines(docs, recurring), "text") == dict(
        enumerate(bodies)
    )


def test_plain_word_requires_three_texts_to_become_wildcard():
    texts = [
        f"The court found the baker {word} on all counts"
        for word in ("guilty", "innocent", "liable")
    ]
    assert rows(find_recurring_lines(documents(*texts[:2])).lines) == []
    assert len(rows(find_recurring_lines(documents(*texts)).lines)) == 3


def test_boilerplate_removal_matches_brute_force_on_random_pages():
    rng = random.Random(0)
    field_values = ["Ann", "«Émile»", "cat", "dog", "17", "3rd", "a@b", "http://x"]
    templates = [
        rng.choices(["so", "we", "go", "on"], k=rng.randint(0, 11)) for _ in range(300)
    ]

    def generate_line() -> str:
        return " ".join(
            rng.choice(field_values) if rng.random() < 0.2 else token
            for token in rng.choice(templates)
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(200)
    ]
    texts += [*texts[:20], None, ""]
    docs = documents(*texts)
    expected = remove_boilerplate(texts)
    assert collect_by_id(
        drop_recurring_lines(docs, find_recurring_lines(docs)), "text"
    ) == dict(enumerate(expected))
    assert 40 < sum(text != cleaned for text, cleaned in zip(texts, expected)) < 180


def test_skips_template_extraction_for_lines_sharing_only_a_prefix(monkeypatch):
    materialized = {}

    def settle_spy(df, label):
        materialized[label] = settle(df, label)
        return materialized[label]

    monkeypatch.setattr(line_templates, "settle", settle_spy)
    unique_lines = [
        f"The story {' '.join(f'{chr(0x4E00 + n)}{letter}' for letter in 'abcde')}"
        for n in range(50)
    ]
    # Five shared tokens out of seven just meet the similarity threshold; four do not.
    similar_lines = [
        "The story was told by Ann Lee",
        "The story was told by Bo Ray",
        "The story was told To Cy Fox",
    ]
    recurring = find_recurring_lines(documents(*unique_lines, *similar_lines))
    assert rows(recurring.templates, "template", "n_texts") == [
        ("The story was told by <*> <*>", 2)
    ]
    assert materialized["templates"].count() == 2


def test_tokenization_normalizes_only_ascii_whitespace():
    words = ["All", "rights", "are", "hereby", "reserved"]
    ascii_variants = [
        separator.join(words)
        for separator in (" ", "   ", "\t", "\v", "\f", "\r", " \t ")
    ]
    ascii_variants += [f" {ascii_variants[0]} ", f"\t{ascii_variants[0]}\r"]
    unchanged_texts = [
        "\xa0".join(words),
        f"\x1f{ascii_variants[0]}",
        f"{ascii_variants[0]}\u2003",
        " ",
        "\t\r",
        "  \n\f",
    ]
    docs = documents(*ascii_variants, *unchanged_texts)
    cleaned_df = drop_recurring_lines(docs, find_recurring_lines(docs))
    assert collect_by_id(cleaned_df, "text") == dict(
        enumerate([*[""] * len(ascii_variants), *unchanged_texts])
    )


def test_min_texts_of_one_matches_unique_lines():
    recurring = find_recurring_lines(
        documents("Nobody else has ever written this"), TemplateRule(min_texts=1)
    )
    assert rows(recurring.templates, "template", "n_texts") == [
        ("Nobody else has ever written this", 1)
    ]

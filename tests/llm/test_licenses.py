"""Test license name detection against brute force, and template matching on handwritten notices."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import pytest

from tests.llm.brute_force import named_licenses
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from waitlens.llm.license_templates import TEMPLATES, LicenseTemplate
from waitlens.llm.licenses import scan_licenses, compute_word_idf

NAMED_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")


def _tokenize(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def test_named_licenses_match_brute_force():
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mİt",
        "apache",
        "General Public",
        "LICENSE",
        "license",
        "licenses",
        "é",
        " ",
        " ",
        "-",
        "_\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "mit",
        "general public",
        *["".join(rng.choices(fragments, k=40)) for _ in range(200)],
    ]
    texts.append(f"{generate_text(1, 20_000)} Apache License")
    actual = collect_by_id(scan_licenses(documents(*texts)), *NAMED_COLUMNS, "labels")
    assert {doc_id: values[:-1] for doc_id, values in actual.items()} == dict(
        enumerate(map(named_licenses, texts))
    )
    assert all(
        set(base_labels.split(",")) - {""} <= set(labels.split(","))
        for *_, base_labels, labels in actual.values()
    )


def test_each_template_matches_own_text_alone_and_in_combined_document():
    notices = [
        f"{generate_text(n, 12)} {template.text}"
        for n, template in enumerate(TEMPLATES)
    ]
    matches = collect_by_id(
        scan_licenses(documents(*notices, " ".join(notices))), "matches"
    )
    labels = [
        {match.label for match in matches[doc_id]} for doc_id in range(len(notices) + 1)
    ]
    assert labels == [
        *[{template.label} for template in TEMPLATES],
        {template.label for template in TEMPLATES},
    ]


def test_match_requires_aligned_words_and_key_phrases():
    mit_text = next(template.text for template in TEMPLATES if template.label == "mit")
    texts = [
        mit_text.upper().replace(" ", "\n * "),
        mit_text.replace("any person", "any legal person").replace(
            "documentation", "help"
        ),
        mit_text.replace("hereby granted", "hereby denied"),
        mit_text.replace("obtaining", f"{generate_text(1, 30)} obtaining"),
        " ".join(reversed(mit_text.split())),
        generate_text(2),
    ]
    actual = collect_by_id(scan_licenses(documents(*texts)), "labels", "score")
    assert actual[0] == ("mit", 1.0)
    assert actual[1][0] == "mit" and 0.75 < actual[1][1] < 1
    assert [actual[doc_id] for doc_id in range(2, 6)] == [("", 0.0)] * 4


def test_match_is_idf_weighted_and_reports_span():
    templates = [LicenseTemplate("own", "use the quux terms", ("use",))]
    docs = documents("a b use any quux terms c", "use the other terms", *["the"] * 8)
    idf = compute_word_idf(docs, templates)
    assert idf["quux"] > idf["terms"] == idf["use"] > idf["the"]
    matches = collect_by_id(scan_licenses(docs, templates), "matches")
    assert matches[0] == [
        (2, 5, "own", pytest.approx(1 - idf["the"] / sum(idf.values()), abs=1e-6))
    ]
    assert matches[1] == []


def test_variants_get_distinct_labels_and_license_overrides_all_rights_reserved():
    bsd_text = next(template.text for template in TEMPLATES if template.label == "bsd")
    label_by_notice = {
        "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence": "cc-by-nc-sa",
        "// SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
        "# SPDX-License-Identifier: AGPL-3.0": "agpl",
        "SPDX-License-Identifier: MPL-2.0": "mpl",
        f"Copyright 2020. All rights reserved. {bsd_text}": "bsd",
        "Copyright 2020. All rights reserved.": "proprietary",
    }
    assert collect_by_id(scan_licenses(documents(*label_by_notice)), "labels") == dict(
        enumerate(label_by_notice.values())
    )


def test_indexed_search_matches_brute_force_sliding_window():
    rng, texts = random.Random(1), []
    for doc_id in range(120):
        notice = [
            word if rng.random() < 0.9 else "other"
            for word in _tokenize(rng.choice(TEMPLATES).text)
        ]
        texts.append(
            [
                *_tokenize(generate_text(doc_id, doc_id % 4)),
                *notice[rng.randrange(2) :],
                *_tokenize(generate_text(-doc_id, 3)),
            ]
        )
    doc_freq = Counter(word for text in texts for word in set(text))

    def find_expected_matches(tokens: list[str]) -> Iterator[tuple]:
        for template in TEMPLATES:
            template_words = _tokenize(template.text)
            weights = [
                1 + math.log((1 + len(texts)) / (1 + doc_freq[word]))
                for word in template_words
            ]
            for start in range(1 - len(template_words), len(tokens)):
                first, stop = max(start, 0), min(
                    start + len(template_words), len(tokens)
                )
                matched_offsets = [
                    pos - start
                    for pos in range(first, stop)
                    if tokens[pos] == template_words[pos - start]
                ]
                score = sum(weights[offset] for offset in matched_offsets) / sum(
                    weights
                )
                passage = f" {' '.join(tokens[first:stop])} "
                has_phrase = [
                    f" {phrase} " in passage
                    for phrase in template.required + template.forbidden
                ]
                if score >= 0.75 and has_phrase == [True] * len(template.required) + [
                    False
                ] * len(template.forbidden):
                    yield first, stop - 1, template.label, round(score, 6)

    actual = collect_by_id(
        scan_licenses(documents(*map(" ".join, texts)), slack=0), "matches"
    )
    assert actual == {
        doc_id: sorted(find_expected_matches(text)) for doc_id, text in enumerate(texts)
    }
    assert 40 < sum(map(bool, actual.values())) < 110

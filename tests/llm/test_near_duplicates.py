"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.helpers import create_df, rows
from tests.llm.brute_force import duplicate_groups
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from waitlens.llm import minhash, near_duplicates
from waitlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)


def _apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(
            ["x", "y"], k=rng.randrange(2)
        )
    return " ".join(words)


def _sequential_text(start: int, n_shingles: int) -> str:
    return " ".join(f"n{number}" for number in range(start, start + n_shingles + 4))


def _templated_page(fields: list[int]) -> str:
    """Build a 200-word page from a fixed template and 20 field values."""
    parts = [
        f"{_sequential_text(10 * i, 1)} value{value} {_sequential_text(10 * i + 5, 0)}"
        for i, value in enumerate(fields)
    ]
    return " ".join(parts)


def _count_verified_pairs(
    texts: list[str], config: SimilarityConfig
) -> tuple[int, dict]:
    """Return the number of pairs verified on full shingle sets, excluding star edges, and the result for each text."""
    with patch.object(
        near_duplicates, "_confirm", wraps=near_duplicates._confirm
    ) as mock_confirm:
        results = collect_by_id(
            mark_near_duplicates(documents(*texts), config),
            "n_shingles",
            "component_id",
            "kept",
        )
    return mock_confirm.call_args.args[0].count(), results


@pytest.mark.parametrize(("percent", "crowd"), [(80, 1024), (85, 1024), (85, 8)])
def test_groups_match_brute_force_on_clusters_chains_boilerplate_and_threshold_cases(
    percent, crowd
):
    rng = random.Random(percent)
    star = [
        _apply_random_edits(generate_text(1), rng.randrange(7), rng) for _ in range(200)
    ]
    tree = [generate_text(2, 150)]
    for _ in range(200):
        tree.append(_apply_random_edits(rng.choice(tree), rng.randrange(1, 6), rng))
    chain = [_sequential_text(6 * step, 100) for step in range(40)]
    boilerplate = [
        f"{generate_text(3)} {generate_text(100 + n, 1 + n % 30)}" for n in range(100)
    ]
    threshold_cases = [
        _sequential_text(1000, 100),
        _sequential_text(1000, percent),
        _sequential_text(2000, 100),
        _sequential_text(2000, percent - 1),
    ]
    short_texts = [
        "a b",
        "A  b",
        "a b c",
        "b a",
        "É",
        "é",
        "a b c d e",
        "z " * 5,
        "z " * 50,
        "z " * 4,
    ]
    texts = [
        *star,
        *tree,
        *chain,
        *boilerplate,
        *threshold_cases,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    marked_df = mark_near_duplicates(
        documents(*texts), SimilarityConfig(percent, crowd=crowd)
    )
    assert collect_by_id(
        marked_df, "n_shingles", "component_id", "kept"
    ) == duplicate_groups(dict(enumerate(texts)), percent)


@pytest.mark.parametrize("shingles", [6, 60, 6000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(shingles):
    starts = [
        pair * 10_000 + shift for pair in range(30) for shift in (0, shingles // 3)
    ]
    shingle_sets = minhash.shingle_sets(
        pa.array([_sequential_text(start, shingles) for start in starts]), 5
    )
    signatures = minhash.signatures(*shingle_sets, minhash.build_probe_order(240))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.5, abs=0.03)
    assert not (signatures[0] == signatures[2]).any()


def test_handles_null_ids_reused_ids_and_duplicate_rows():
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    records = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, f"{text_a} more"),
        (7, text_a),
        (None, text_b),
        (5, text_c),
        (8, ""),
        (9, ""),
    ]
    docs = create_df(DOCUMENT_SCHEMA, *[(*record, None, None) for record in records])
    expected = [
        (None, None, True),
        (None, 5, False),
        *[(5, 5, True)] * 4,
        (7, 5, False),
        (8, 8, True),
        (9, 9, True),
    ]
    assert (
        rows(mark_near_duplicates(docs), "doc_id", "component_id", "kept") == expected
    )
    deduplicated = [
        (doc_id, text.removesuffix(" more"))
        for doc_id, text in rows(drop_near_duplicates(docs), "doc_id", "text")
    ]
    assert deduplicated == [
        (None, text_b),
        *sorted([(5, text_a), (5, text_c)]),
        (8, ""),
        (9, ""),
    ]


def test_groups_templated_pages_with_few_verified_pairs():
    rng = random.Random(0)
    page_fields = [rng.choices(range(4), k=20) for _ in range(900)]
    page_fields += [
        [(value + (i % 7 == n % 6)) % 4 for i, value in enumerate(page_fields[n])]
        for n in range(300)
    ]
    texts = list(map(_templated_page, page_fields))
    n_pairs, results = _count_verified_pairs(texts, SimilarityConfig(85, crowd=8))
    assert results == duplicate_groups(dict(enumerate(texts)), 85)
    assert sum(kept for *_, kept in results.values()) == 900 and n_pairs < len(texts)


def test_candidate_pairs_grow_subquadratically_on_templated_pages():
    texts = [
        _templated_page(random.Random(n).choices(range(4), k=20)) for n in range(4000)
    ]
    with patch.object(
        near_duplicates, "_confirm", side_effect=lambda pairs, *_: pairs.limit(0)
    ) as mock_confirm:
        with patch.object(near_duplicates, "_may_be_linked", return_value=lit(True)):
            for n_docs in (2000, 4000):
                near_duplicates.group_near_duplicates(
                    documents(*texts[:n_docs]), SimilarityConfig(85, crowd=8)
                )
    n_pairs_small, n_pairs_large = (
        call.args[0].count() for call in mock_confirm.call_args_list[1::2]
    )
    assert n_pairs_large < 2.5 * n_pairs_small

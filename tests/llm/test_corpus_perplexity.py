"""Tests for leave-one-out corpus scoring, checked against a reference Stupid Backoff implementation."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from tests.llm.brute_force import backoff_score
from tests.llm.helpers import collect_by_id, documents, generate_text
from waitlens.llm import corpus_perplexity
from waitlens.llm.corpus_perplexity import score_against_corpus

_TEXTS = [
    *[generate_text(i, 5 + 9 * i) for i in range(20)],
    generate_text(3, 32),
    None,
    "",
    "The",
    "of the",
    "only here " * 30,
]


def _expected_scores(texts: list[str | None], order: int) -> dict[int, object]:
    """Return each text's word count, score, full-match count and unknown-word count against all other texts."""
    corpus = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    expected = {}
    ngrams = [
        [tuple(words[i : i + order]) for i in range(len(words) - order + 1)]
        for words in corpus
    ]
    for doc_id, words in enumerate(corpus):
        other_docs, known_ngrams = corpus[:doc_id] + corpus[doc_id + 1 :], set().union(
            *ngrams[:doc_id], *ngrams[doc_id + 1 :]
        )
        vocabulary = set().union(*other_docs)
        counts = sum(ngram in known_ngrams for ngram in ngrams[doc_id]), sum(
            word not in vocabulary for word in words
        )
        expected[doc_id] = pytest.approx(
            (len(words), backoff_score(words, other_docs, order), *counts)
        )
    return expected


def _score_texts(texts: list[str | None], **options) -> dict:
    scores_df = score_against_corpus(documents(*texts), **options)
    return collect_by_id(
        scores_df, "n_words", "log10_score", "n_full_matches", "n_unknown"
    )


@pytest.mark.parametrize(("order", "passes"), [(1, 1), (2, 1), (3, 2), (4, 1)])
def test_scores_match_leave_one_out_reference(order, passes):
    assert _score_texts(_TEXTS, order=order, passes=passes) == _expected_scores(
        _TEXTS, order
    )


def test_ngrams_do_not_cross_document_boundaries():
    texts = [f"green tea {i} hot" for i in range(24)] + ["hot green tea"] * 2
    assert _score_texts(texts, passes=1) == _expected_scores(texts, 3)


def test_estimates_count_of_bigram_that_is_rare_in_every_batch(monkeypatch):
    monkeypatch.setattr(corpus_perplexity, "_STRIDE", 16)
    bigram_hash = corpus_perplexity._HashedBatch(pa.array(["seldom seen"])).pairs[1]
    estimated_count = 0
    for seed in range(400):
        bigram_hashes, weights = corpus_perplexity._HashedBatch(
            pa.array([generate_text(seed, 200), *["seldom seen"] * 4])
        ).pair_estimates()
        estimated_count += weights[bigram_hashes == bigram_hash].sum()
    assert estimated_count == pytest.approx(400 * 4, rel=0.3)


def test_hot_bigram_uses_skew_join_without_changing_scores(monkeypatch):
    join_results = []
    original_join = corpus_perplexity._join_spread
    monkeypatch.setattr(
        corpus_perplexity,
        "_join_spread",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )
    monkeypatch.setattr("waitlens.llm.language_model.BROADCAST_LIMIT", 0)
    texts = [
        f"{generate_text(i % 7, 6)} {'ha ' * 21} {generate_text(i, 14)}"
        for i in range(20)
    ]
    assert _score_texts(texts, passes=1) == _expected_scores(texts, 3)
    assert join_results[0].count() == 20 * 20


def test_bundle_count_scales_with_corpus_size_not_slices_times_buckets(monkeypatch):
    monkeypatch.setattr(corpus_perplexity, "_SLICE_BYTES", 2000)

    def count_bundles_and_windows(scale: int) -> tuple[int, int]:
        docs = documents(
            *[" ".join(f"w{i}x{j}" for j in range(200)) for i in range(20 * scale)]
        )
        bundles_df = corpus_perplexity._bundle_windows(
            docs.selectExpr("doc_id AS doc", "text").coalesce(1), 3, 4 * scale, abs
        )
        return bundles_df.selectExpr("count(*)", "sum(size(windows.doc))").first()

    (n_bundles_1x, n_windows_1x), (n_bundles_5x, n_windows_5x) = (
        count_bundles_and_windows(1),
        count_bundles_and_windows(5),
    )
    assert (n_windows_1x, n_windows_5x) == (4000, 20_000)
    assert n_bundles_5x <= 6 * n_bundles_1x


def test_counting_and_lookup_share_one_shuffle(spark):
    texts_df = documents(*_TEXTS).selectExpr(
        "doc_id AS doc", "ifnull(text, '') AS text"
    )
    with corpus_perplexity._colocated_join_settings(spark):
        joined_df = corpus_perplexity._join_counts_by_partition(
            corpus_perplexity._bundle_windows(texts_df, 3, 8, lambda pairs: pairs), 3, 2
        )
        joined_df.collect()
    final_plan = (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (final_plan.count("- Exchange"), final_plan.count("ReusedExchange")) == (
        1,
        3,
    )

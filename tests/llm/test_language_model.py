"""Test Stupid Backoff scores against a recursive reference implementation."""

from __future__ import annotations

import math
import re

import pytest

from tests.llm.brute_force import backoff_score
from tests.llm.helpers import collect_by_id, documents, generate_text
from waitlens.llm.corpus_perplexity import score_against_corpus
from waitlens.llm.language_model import count_ngrams, score_documents

_TEXTS = [
    *[generate_text(n, 5 + 9 * n) for n in range(30)],
    generate_text(3, 32),
    None,
    "",
    "The",
    "of the",
    "only here " * 30,
]


def _tokenize(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def test_scores_match_hand_computed_values():
    scored_df = score_against_corpus(documents("a b c", "a b d", "A, b c? b z"))
    score = (2 / 6) * (2 / 2) * (1 / 2) * (0.4**2 * 2 / 6) * (0.4**3 / 6)
    actual = collect_by_id(
        scored_df, "n_words", "log10_score", "n_full_matches", "n_unknown", "perplexity"
    )
    assert actual[2] == pytest.approx((5, math.log10(score), 1, 1, score ** (-1 / 5)))


@pytest.mark.parametrize("partitions", [1, 4])
def test_leave_one_out_scores_match_reference_for_any_partition_count(partitions):
    docs = documents(*_TEXTS)
    model = count_ngrams(docs, order=3, min_count=2, partitions=partitions)
    assert [not table.isEmpty() for table in model.tables[-1]] == [True] * partitions
    corpus = [_tokenize(text) for text in _TEXTS]
    expected = {
        n: backoff_score(words, corpus[:n] + corpus[n + 1 :], 3)
        for n, words in enumerate(corpus)
    }
    assert collect_by_id(
        score_documents(docs, model, leave_out=True), "log10_score"
    ) == pytest.approx(expected)


def test_scores_documents_with_model_trained_on_another_corpus():
    model = count_ngrams(documents(*_TEXTS), order=4, partitions=1)
    texts = [_TEXTS[5], generate_text(99), "never seen", None]
    expected = {
        n: backoff_score(_tokenize(text), list(map(_tokenize, _TEXTS)), 4, 0.3)
        for n, text in enumerate(texts)
    }
    assert collect_by_id(
        score_documents(documents(*texts), model, backoff=0.3), "log10_score"
    ) == pytest.approx(expected)


def test_small_model_scores_larger_corpus_without_broadcast(monkeypatch):
    monkeypatch.setattr("waitlens.llm.language_model.BROADCAST_LIMIT", 0)
    model = count_ngrams(documents(*_TEXTS[:8]), order=2, partitions=2)
    training_corpus = list(map(_tokenize, _TEXTS[:8]))
    expected = {
        n: backoff_score(_tokenize(text), training_corpus, 2)
        for n, text in enumerate(_TEXTS)
    }
    assert collect_by_id(
        score_documents(documents(*_TEXTS), model), "log10_score"
    ) == pytest.approx(expected)

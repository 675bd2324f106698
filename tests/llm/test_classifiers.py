"""Tests for the toxicity and quality classifiers: numerical correctness and accuracy on held-out texts."""

from __future__ import annotations

import math
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df, rows, values
from tests.llm.helpers import collect_by_id, documents, generate_text
from waitlens.llm import quality_classifier as quality
from waitlens.llm import toxicity
from waitlens.llm.labels import aggregate_labels
from waitlens.llm.text_statistics import STATISTICS, compute_text_statistics
from waitlens.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    run_ftrl_pass,
    compute_ftrl_weights,
    score_toxicity,
    train_toxicity,
)


def _make_labels(column: str, labels) -> object:
    return create_df(
        f"doc_id bigint, {column} int",
        *[(doc_id, int(label)) for doc_id, label in enumerate(labels)],
    )


def test_aggregate_labels_averages_conflicts_and_ignores_nulls():
    labels_df = create_df(
        "doc_id bigint, toxic int", (1, 1), (1, 0), (2, None), (None, 1), (3, 1), (3, 1)
    )
    assert rows(aggregate_labels(labels_df, "toxic")) == [(1, 0.5), (3, 1.0)]


def test_ftrl_matches_published_update_rule():
    rng = random.Random(0)
    config = TrainingConfig(alpha=0.5, beta=1.0, l1=2.0, l2=0.3, epochs=1)
    examples = [np.array(sorted(rng.sample(range(12), 4))) for _ in range(200)]
    labels = np.array([float(3 in example) for example in examples])
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i):
        thresholded_z = (
            0 if abs(z[i]) <= config.l1 else z[i] - math.copysign(config.l1, z[i])
        )
        return -thresholded_z / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for row in range(200):
        gradient = (
            1 / (1 + math.exp(-sum(map(compute_weight, examples[row])))) - labels[row]
        )
        for i in examples[row]:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
    state = run_ftrl_pass(np.zeros((2, 12)), examples, labels, np.ones(12), config)
    assert compute_ftrl_weights(*state, config) == pytest.approx(
        [compute_weight(i) for i in range(12)]
    )


def test_toxicity_generalizes_to_unseen_insult_variants():
    # A synthetic insult with a different suffix in every text.
    is_toxic = [i % 3 == 0 for i in range(600)]
    docs = documents(
        *[
            f"{generate_text(i, 24)} {'snollyg' if label else 'sunbeam'}{i}"
            for i, label in enumerate(is_toxic)
        ]
    )
    predicted = collect_by_id(
        score_toxicity(
            docs, train_toxicity(docs, _make_labels("toxic", is_toxic[:500]))
        ),
        "predicted",
    )
    assert [predicted[i] for i in range(500, 600)] == is_toxic[500:]


def test_toxicity_learns_unigrams_bigrams_and_skip_grams_across_shards():
    # Synthetic insults: a unigram, a bigram and a skip-gram. The last two are non-toxic when reversed.
    phrases = ["snollygoster", "wet sock", "go {} home", "sock wet", "home {} go", "{}"]
    texts = [
        f"{generate_text(i, 24)} {phrases[i % 6].format(i)} {generate_text(-i, 24)}"
        for i in range(1, 1201)
    ]
    is_toxic = [i % 6 < 3 for i in range(1, 1201)]
    docs = documents(
        *texts, f"{generate_text(0, 20_000)} snollygoster wet sock", "", None
    )
    config = TrainingConfig(shards=4)
    model = train_toxicity(
        docs, _make_labels("toxic", is_toxic[:1000]), training=config
    )
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert [scores[i] >= 0.5 for i in range(1000, 1201)] == [*is_toxic[1000:], True]
    assert 0 < scores[1201] == scores[1202] < 0.5
    assert len(model.weights) < 100

    repartitioned_model = train_toxicity(
        docs.repartition(7), _make_labels("toxic", is_toxic[:1000]), training=config
    )
    assert repartitioned_model.weights == pytest.approx(model.weights)


def test_toxicity_learns_rare_insults_regardless_of_shard_count_and_text_length():
    # Sixty synthetic insults, each appearing in ten texts.
    insults = [f"{random.Random(seed).getrandbits(40):x}" for seed in range(60)]
    texts = [
        f"{generate_text(i, 24)} {insults[i // 5 % 60] * (i % 5 == 0)}"
        for i in range(3000)
    ]
    docs = documents(*texts)
    labels_df = _make_labels("toxic", [i % 5 == 0 for i in range(2400)])
    for n_shards in (1, 30):
        model = train_toxicity(
            docs, labels_df, training=TrainingConfig(shards=n_shards)
        )
        flagged_ids = values(
            score_toxicity(docs, model).filter("doc_id >= 2400 AND predicted = 1"),
            "doc_id",
        )
        assert (
            set(flagged_ids) <= set(range(2400, 3000, 5))
            and len(flagged_ids) >= 0.95 * 120
        )
    padded_model = train_toxicity(
        documents(*[text.ljust(3000) for text in texts]),
        labels_df,
        training=TrainingConfig(shards=30),
    )
    assert padded_model.weights.tolist() == model.weights.tolist()


def test_toxicity_score_sums_weights_of_distinct_features():
    def get_unique_feature(text: str, *other_texts: str) -> int:
        """Return the single feature of `text` that appears in none of `other_texts`."""
        [feature] = np.setdiff1d(
            *[
                toxicity.extract_hashed_features(pa.array(texts))[0]
                for texts in ([text], other_texts)
            ]
        )
        return feature

    weights = {
        0: -1.0,
        get_unique_feature("a", ""): 1.0,
        get_unique_feature("a b", "b a"): 2.0,
        get_unique_feature("a x b", "a x", "x b"): 4.0,
    }
    model = ToxicityModel(*map(np.array, zip(*sorted(weights.items()))))
    expected_margins = {
        "": -1,
        "b": -1,
        "A a!": 0,
        "a b a b": 2,
        "a, y b": 4,
        "a b b": 6,
        "b y a": 0,
    }
    results = collect_by_id(
        score_toxicity(documents(*expected_margins), model), "score", "predicted"
    )
    for doc_id, margin in enumerate(expected_margins.values()):
        assert results[doc_id] == (
            pytest.approx(1 / (1 + math.exp(-margin))),
            margin >= 0,
        )


def test_train_toxicity_raises_when_max_features_exceeded():
    docs = documents(*["wet sock", "dry hat"] * 3)
    with patch.object(toxicity, "MAX_FEATURES", 5), pytest.raises(
        ValueError, match="too many"
    ):
        train_toxicity(docs, _make_labels("toxic", [1, 0] * 3))


def test_empty_labels_give_zero_toxicity_and_full_quality_for_non_blank_text():
    docs = documents(generate_text(1), " ", None)
    assert values(
        score_toxicity(docs, train_toxicity(docs, _make_labels("toxic", []))), "score"
    ) == [0, 0, 0]
    model = quality.train_quality_classifier(docs, _make_labels("quality", []))
    assert collect_by_id(quality.score_quality(docs, model), "score") == {
        0: 1,
        1: 0,
        2: 0,
    }


def test_text_statistics_match_hand_computed_values():
    stats, blank_stats = compute_text_statistics(
        pa.array(["GO GO GO GO a#1.!\nxy", " \n"])
    )
    squared_stats = dict(zip(STATISTICS, stats**2))
    expected_byte_counts = {
        "capitals": 8,
        "digits": 1,
        "pauses": 1,
        "exclamations": 1,
        "symbols": 1,
        "line_ends": 2,
    }
    expected_word_counts = {
        "short_words": 5,
        "repeated_words": 3,
        "commonest_word": 3,
        "stutters": 3,
        "repeated_triples": 1,
    }
    assert {
        name: squared_stats[name] * 21 for name in expected_byte_counts
    } == pytest.approx(expected_byte_counts)
    assert {
        name: squared_stats[name] * 6 for name in expected_word_counts
    } == pytest.approx(expected_word_counts)
    assert np.expm1(stats[:2]) == pytest.approx([6, 2.5])
    assert not blank_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(6, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = quality.FourierFeatures.draw(scales, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-0.5 * (((points[:, None] - points) / scales) ** 2).sum(axis=2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_violators_by_weight():
    fitted = quality.fit_isotonic_regression(
        np.array([0.1, 0.8, 0.6, 0.1, 0.9, 0.9]), np.array([1, 1, 1, 2, 1, 3])
    )
    assert fitted == pytest.approx([0.1, 0.4, 0.4, 0.4, 0.9, 0.9])


def test_distributed_ridge_fit_is_exact_and_rejects_unseen_low_quality_text():
    transforms = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: text[:30] * 20,
        str,
        str,
        str,
    ]
    texts = [transforms[i % 6](generate_text(i, 30 + i)) for i in range(240)]
    is_high_quality = np.array([i % 6 > 2 for i in range(240)])
    docs = documents(*texts).repartition(5)
    model = quality.train_quality_classifier(
        docs, _make_labels("quality", is_high_quality[:180]), ridge=0.1
    )

    design_matrix = model.features(compute_text_statistics(pa.array(texts[:180])))
    assert design_matrix.T @ (
        is_high_quality[:180] - design_matrix @ model.weights
    ) == pytest.approx(0.1 * model.weights, abs=1e-8)
    assert (np.diff(model.probabilities) >= 0).all()
    assert (
        values(quality.filter_by_quality(docs, model), "doc_id")
        == np.flatnonzero(is_high_quality).tolist()
    )

    raw_scores = (
        model.features(compute_text_statistics(pa.array(texts))) @ model.weights
    )
    scores = collect_by_id(quality.score_quality(docs, model), "score")
    assert scores == pytest.approx(
        dict(enumerate(np.interp(raw_scores, model.raw_scores, model.probabilities)))
    )
    max_score = max(scores.values())
    ids_at_threshold = sorted(
        doc_id for doc_id, score in scores.items() if score == max_score
    )
    assert (
        values(quality.filter_by_quality(docs, model, max_score), "doc_id")
        == ids_at_threshold
    )

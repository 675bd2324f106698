"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013). Features are
selected once, using statistics from all shards. In each epoch, the shards train in parallel from the same state, and
their accumulator updates are summed. The L1 penalty applies to the summed accumulators, so an insult that is rare in
each shard gets the same weight as it would with a single shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    pmod,
    rtrim,
    when,
    xxhash64,
)

from waitlens.llm import tokens
from waitlens.llm.documents import whole_text
from waitlens.llm.labels import aggregate_labels
from waitlens.scratch import materialize

# Word offsets for each feature type: unigrams, bigrams, and skip-grams that skip one word.
PATTERNS = ((0,), (0, 1), (0, 2))
# Byte lengths of the word prefixes used as stem features, so that the model generalises across forms of an insult.
STEM_BYTES = (5, 7)
_BIAS = 0
# Selecting more features raises an error. At this limit, each epoch broadcasts 50 MB and collects 16 MB per shard.
MAX_FEATURES = 1 << 21


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `alpha` and `beta` set per-coordinate learning rates, `l1` and `l2` regularisation.

    A feature is selected if its association with a label is at least as significant as that of a feature found in
    `min_documents` examples of that label and no others. `max_examples` caps the number of labelled ids used, and
    `shards` is the number of training partitions.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0
    epochs: int = 10
    min_documents: int = 3
    max_examples: int = 100_000
    shards: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of sorted 32-bit hashed `features` and their non-zero `weights`. Feature 0 is the bias."""

    features: np.ndarray
    weights: np.ndarray


def _extract_prefixes(
    words: tokens.TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of words with at least `size` bytes, and their `size`-byte prefixes packed into integers."""
    indices = np.flatnonzero(words.lengths >= size)
    return indices, words.load(words.starts[indices], np.full(len(indices), size))


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features of each text as one flat array, and the number of features per text."""
    words = tokens.split_normalized_words(texts)
    hashes = words.hashes()
    text_ids = tokens.segment_ids(words.per_text)
    feature_groups = [
        tokens.hash_ngrams(hashes, text_ids, offsets) for offsets in PATTERNS
    ]
    feature_groups += [_extract_prefixes(words, size) for size in STEM_BYTES]
    keys = [np.arange(len(texts)) << 32 | _BIAS]
    for group_id, (starts, grams) in enumerate(feature_groups):
        keys.append(
            text_ids[starts] << 32
            | (tokens.mix64(grams + group_id) >> 32).view(np.int64)
        )
    distinct_keys = tokens.sorted_distinct(np.concatenate(keys))
    return distinct_keys.astype(np.uint32), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in tokens.iter_slices(batch["text"], 2 << 20):
            features, sizes = extract_hashed_features(batch["text"][span])
            distinct, inverse, support = np.unique(
                features, return_inverse=True, return_counts=True
            )
            net_votes = np.bincount(
                inverse, np.repeat(2 * batch["label"][span].to_numpy() - 1, sizes)
            )
            yield pa.record_batch(
                {
                    "feature": distinct.astype(np.int64),
                    "support": support,
                    "lead": net_votes,
                }
            )


def _select_features(examples: DataFrame, min_documents: int) -> np.ndarray:
    """Return the bias and the sorted features whose association with a label passes a sign test.

    The majority class is downsampled to about the size of the minority class, so that an uninformative feature
    favours neither label, however rare toxic texts are.
    """
    is_toxic = col("label") >= 0.5
    class_counts = examples.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    balanced = examples.filter(
        pmod(
            xxhash64("order"),
            when(is_toxic, class_counts[0]).otherwise(class_counts[1]),
        )
        < min(class_counts)
    )
    votes = balanced.select("text", "label").mapInArrow(
        _count_votes, "feature bigint, support bigint, lead double"
    )
    sign_tests = votes.groupBy("feature").agg(
        (F.sum("lead") ** 2 >= min_documents * F.sum("support")).alias("leans")
    )
    selected = materialize(
        sign_tests.filter("leans").select("feature"), "toxicity-features"
    )
    if selected.count() > MAX_FEATURES:
        raise ValueError(
            f"over {MAX_FEATURES} features are too many to broadcast; raise min_documents"
        )
    return np.union1d(selected.toArrow()["feature"].to_numpy(), [_BIAS]).astype(
        np.uint32
    )


def _get_feature_indices(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Return the indices of each text's features in the sorted `vocabulary`, dropping unknown features."""
    features, sizes = extract_hashed_features(texts)
    indices = np.searchsorted(vocabulary, features).clip(max=len(vocabulary) - 1)
    is_known = vocabulary[indices] == features
    known_counts = np.bincount(
        tokens.segment_ids(sizes)[is_known], minlength=len(texts)
    )
    return tokens.to_list_array(indices[is_known].astype(np.int32), known_counts)


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the weights from the FTRL accumulators of gradients `z` and squared gradients `n`."""
    return (z.clip(-training.l1, training.l1) - z) / (
        (training.beta + np.sqrt(n)) / training.alpha + training.l2
    )


def run_ftrl_pass(
    state: np.ndarray,
    examples: list[np.ndarray],
    labels: np.ndarray,
    shard_counts: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Run one FTRL pass and return the deltas for rows z and n of `state`. Each example lists its active coordinates.

    Shards that all correct the same error would overshoot when their updates are summed. To avoid this, each step is
    scaled as if the coordinate's number of shards in `shard_counts` had all taken it, and only this shard's share of
    the update is returned.
    """
    z, n = updated = state.copy()
    for active, label in zip(examples, labels):
        old_z = z[active]
        old_n = n[active]
        scale = shard_counts[active]
        weights = compute_ftrl_weights(old_z, old_n, training)
        gradient = _sigmoid(weights.sum()) - label
        n[active] = new_n = old_n + scale * gradient**2
        z[active] = (
            old_z
            + scale * gradient
            - (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha * weights
        )
    return (updated - state) / shard_counts


def _run_epoch(
    shards: DataFrame,
    state: np.ndarray,
    shard_counts: np.ndarray,
    seed: int,
    training: TrainingConfig,
) -> np.ndarray:
    """Return the state after one pass over each partition of `shards`. The result is independent of row order."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast((state, shard_counts))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            shard = pa.Table.from_batches(batch_list)
            shard = shard.take(
                np.random.default_rng(seed).permutation(
                    np.argsort(shard["order"].to_numpy())
                )
            )
            examples, (initial_state, scales) = [
                row.values.to_numpy() for row in shard["active"]
            ], broadcast_state.value
            delta = run_ftrl_pass(
                initial_state, examples, shard["label"].to_numpy(), scales, training
            )
            yield pa.record_batch({"added": [delta.astype(np.float32).tobytes()]})

    for (delta,) in shards.mapInArrow(train_partition, "added binary").collect():
        state = state + np.frombuffer(delta, np.float32).reshape(state.shape)
    broadcast_state.unpersist()
    return state


def _fit(shards: DataFrame, size: int, training: TrainingConfig) -> np.ndarray:
    """Run all epochs and return the weight vector of length `size`."""
    feature_counts = (
        shards.select(explode("active").alias("coordinate"))
        .groupBy("coordinate")
        .count()
        .toArrow()
    )
    shard_counts = np.ones(size)
    state = np.zeros((2, size))
    shard_counts[feature_counts["coordinate"].to_numpy()] = (
        feature_counts["count"].to_numpy().clip(max=training.shards)
    )
    for epoch in range(training.epochs if len(feature_counts) else 0):
        state = _run_epoch(shards, state, shard_counts, epoch, training)
    return compute_ftrl_weights(*state, training)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `label_col` of `labels`. All non-zero weights are kept.

    If there are more than `training.max_examples` labelled ids, those with the lowest hashes are used. Duplicate rows
    count once, and conflicting labels are averaged.
    """
    sample = (
        aggregate_labels(labels, label_col)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(training.max_examples)
    )
    texts = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(broadcast(sample), "doc_id")
        .distinct()
    )
    sort_key = xxhash64(col("doc_id").cast("long"), rtrim("text")).alias("order")
    texts = materialize(texts.select("text", "label", sort_key), "toxicity-texts")
    features = _select_features(texts, training.min_documents)
    broadcast_features = docs.sparkSession.sparkContext.broadcast(features)
    active = tokens.map_texts(
        lambda batch: _get_feature_indices(batch, broadcast_features.value),
        "array<int>",
    )
    examples = texts.select(active.alias("active"), "label", "order")
    # Repartition once and cache. A lost partition is recomputed from the materialized texts.
    shards = examples.repartitionById(
        training.shards, pmod("order", training.shards).cast("int")
    ).persist()
    try:
        weights = _fit(shards, len(features), training)
    finally:
        shards.unpersist()
    return ToxicityModel(features[weights != 0], weights[weights != 0])


def _predict_probabilities(
    texts: pa.Array, vocabulary: np.ndarray, weights: np.ndarray
) -> pa.Array:
    if not len(vocabulary):
        return pa.array(np.zeros(len(texts)))
    active = _get_feature_indices(texts, vocabulary)
    text_ids = tokens.segment_ids(active.value_lengths().to_numpy())
    return pa.array(
        _sigmoid(np.bincount(text_ids, weights[active.values.to_numpy()], len(texts)))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the toxicity probability `score`, and `predicted`, which is 1 if the score is at least `threshold`.

    Null and empty texts are scored using only the bias. A model trained on no examples scores every text 0.
    Texts are not truncated. Scores depend only on the text, so duplicate rows and null ids need no special handling.
    Existing `score` and `predicted` columns are overwritten, and empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    scored = docs.withColumn(
        "score",
        tokens.map_texts(
            lambda texts: _predict_probabilities(texts, *broadcast_model.value),
            "double",
        ),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

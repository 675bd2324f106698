"""A quality classifier: Gaussian-kernel ridge regression over document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel, so training reduces to one small linear
system whose terms are aggregated per partition, regardless of the number of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, greatest, lit, stddev_pop

from waitlens.llm import tokens
from waitlens.llm.labels import aggregate_labels
from waitlens.llm.text_statistics import STATISTICS, compute_text_statistics
from waitlens.scratch import materialize

_MIN_STD_DEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, dimensions: int, seed: int
    ) -> FourierFeatures:
        """Sample random features for a kernel with one length scale per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), dimensions))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, dimensions))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosine_features, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on `features`, with an isotonic calibration curve from `raw_scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of being high quality."""
        statistics = compute_text_statistics(texts)
        calibrated = np.interp(
            self.features(statistics) @ self.weights,
            self.raw_scores,
            self.probabilities,
        )
        return pa.array(np.where(statistics.any(axis=1), calibrated, 0.0))


def fit_isotonic_regression(means: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to `means`, using the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for mean, count in zip(means, counts, strict=True):
        pool = np.array([mean * count, count, 1.0])
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(length), total / count) for total, count, length in pools]
    )


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["label"].to_numpy()


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for the design matrix Z and labels y of the training set."""
    n_features = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            sums += design.T @ np.column_stack([design, labels])
        yield pa.record_batch(
            {
                "row": np.arange(n_features),
                "sums": tokens.to_list_array(
                    sums.ravel(), [n_features + 1] * n_features
                ),
            }
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        sums = (
            partial_sums["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features + 1)
        )
        return pa.table({"row": partial_sums["row"][:1], "sums": [sums.sum(axis=0)]})

    schema = "row bigint, sums array<double>"
    rows = (
        train_df.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    )
    augmented_matrix = np.array([sums for _, sums in sorted(rows)])
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _fit_calibration_curve(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the closed-form leave-one-out scores of the ridge regression.

    Scores are binned in steps of 0.01 from -1 to 2, so at most 301 rows are collected to the driver.
    """

    def compute_leave_one_out_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            leverage = ((design @ gram_inverse) * design).sum(axis=1)
            scores = (design @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch({"raw": scores.clip(-1, 2), "label": labels})

    score_bins = train_df.mapInArrow(
        compute_leave_one_out_scores, "raw double, label double"
    ).groupBy(F.round("raw", 2))
    raw_scores, means, counts = np.array(
        sorted(score_bins.agg(avg("label"), F.count("*")).collect())
    ).T
    return raw_scores, fit_isotonic_regression(means, counts)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    dimensions: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on all documents labelled 0 or 1 in the `label_col` column of `labels`.

    `bandwidth` is the kernel width in standard deviations of the statistics. Conflicting labels are averaged,
    documents are not deduplicated, and texts without words are excluded. If the training set is empty, the
    model scores every text that has words as 1.
    """

    def compute_statistics_array(texts: pa.Array) -> pa.Array:
        return tokens.to_list_array(
            compute_text_statistics(texts).ravel(), [len(STATISTICS)] * len(texts)
        )

    statistics_df = docs.select(
        "doc_id",
        tokens.map_texts(compute_statistics_array, "array<double>").alias("statistics"),
    )
    labelled_df = statistics_df.filter(array_max("statistics") > 0).join(
        aggregate_labels(labels, label_col), "doc_id"
    )
    train_df = materialize(labelled_df.drop("doc_id"), "quality-examples")
    std_dev_exprs = [
        stddev_pop(col("statistics")[index]) for index in range(len(STATISTICS))
    ]
    n_examples, *std_devs = train_df.agg(
        F.count("*"), *[greatest(expr, lit(_MIN_STD_DEV)) for expr in std_dev_exprs]
    ).first()
    features = FourierFeatures.draw(bandwidth * np.array(std_devs), dimensions, seed)
    if not n_examples:
        return QualityModel(features, np.zeros(dimensions + 1), np.zeros(1), np.ones(1))
    gram, moments = _compute_normal_equations(train_df, features)
    # Avoid `inv`: OpenBLAS's threaded LU factorisation can hang after a fork, and starting Spark forks the process.
    gram_inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
    weights = gram_inverse @ moments
    return QualityModel(
        features,
        weights,
        *_fit_calibration_curve(train_df, features, weights, gram_inverse),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that the text is high quality, and `predicted`, 1 if `score >= threshold`.

    Null texts and texts without words score 0. Texts are never truncated, and the score depends only on the text,
    so duplicate rows and null ids need no special handling. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    scored_df = docs.withColumn("score", tokens.map_texts(model.predict, "double"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of `docs` whose quality score (see `score_quality`) is at least `threshold`.

    Null texts and texts without words are dropped. Duplicate texts are all kept or all dropped, regardless of id.
    All columns pass through unchanged regardless of name, and empty input produces empty output.
    """
    return docs.filter(tokens.map_texts(model.predict, "double") >= threshold)

"""Test the predefined corpus queries on the sample tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.helpers import ascii_lower, collect_by_id, split
from tests.llm.test_licenses import NAMED_COLUMNS
from tests.llm.test_mixing import sampling_tolerance, expected_mixture_targets
from tests.llm.test_quality_rules import BASE_COLUMNS
from waitlens.llm import plans
from waitlens.llm.labels import in_fold


def _read_column(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return _read_column(folder, "documents", "text")


@pytest.mark.parametrize(
    ("plan", "label", "fold", "folds", "threshold", "least_accuracy"),
    [
        (plans.toxicity_scores, "toxic", 0, 5, 0.5, 0.9),
        (plans.quality_scores, "quality", 2, 4, 0.7, 0.95),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, folder, texts, plan, label, fold, folds, threshold, least_accuracy
):
    predictions = collect_by_id(plan(spark, folder), "held_out", "score", "predicted")
    true_labels = _read_column(folder, "labels", label)
    assert predictions.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    eval_pairs = [
        (predictions[doc_id][2], expected)
        for doc_id, expected in true_labels.items()
        if predictions[doc_id][0] and expected is not None
    ]
    n_correct = sum(predicted == expected for predicted, expected in eval_pairs)
    assert n_correct >= least_accuracy * len(eval_pairs)
    assert n_correct > max(Counter(expected for _, expected in eval_pairs).values())


@pytest.mark.parametrize(
    ("plan", "fold", "folds"),
    [(plans.toxicity_scores, 0, 5), (plans.quality_scores, 2, 4)],
)
def test_flipping_held_out_labels_does_not_change_scores(
    spark, folder, tmp_path, plan, fold, folds
):
    flipped_labels = {
        name: F.abs(in_fold(fold, folds).cast("int") - col(name))
        for name in ("quality", "toxic")
    }
    plans.read_table(spark, folder, "labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert collect_by_id(plan(spark, str(tmp_path)), "score") == pytest.approx(
        collect_by_id(plan(spark, folder), "score"), abs=1e-6
    )


def test_quality_verdicts(spark, folder, texts):
    actual = collect_by_id(plans.quality_verdicts(spark, folder), *BASE_COLUMNS, "kept")
    assert {n: row[:-1] for n, row in actual.items()} == {
        n: brute_force.base_counts(text) for n, text in texts.items()
    }
    kept_by_id = {
        doc_id: kept
        for doc_id, (*_, base_failed, kept) in actual.items()
        if not base_failed
    }
    confusion_matrix = Counter(
        (label, kept_by_id.get(doc_id))
        for doc_id, label in _read_column(folder, "labels", "quality").items()
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]


def test_license_labels(spark, folder, texts):
    actual = collect_by_id(plans.license_labels(spark, folder), *NAMED_COLUMNS)
    assert actual == {
        doc_id: brute_force.named_licenses(text) for doc_id, text in texts.items()
    }


def test_near_duplicate_groups(spark, folder, texts):
    actual = collect_by_id(
        plans.near_duplicate_groups(spark, folder), "n_shingles", "component_id", "kept"
    )
    assert actual == brute_force.duplicate_groups(texts, 85)


def test_benchmark_contamination(spark, folder, texts):
    items = [
        item for item in _read_column(folder, "benchmark", "text").values() if item
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in (text or "") for item in items)
    }
    flags = collect_by_id(plans.benchmark_contamination(spark, folder), "contaminated")
    assert (
        {doc_id for doc_id, flag in flags.items() if flag} == contaminated_ids != set()
    )


def test_source_mix(spark, folder, texts):
    sources = _read_column(folder, "documents", "source")
    source_sizes = Counter()
    sampled_sizes = Counter()
    mix = collect_by_id(
        plans.source_mix(spark, folder), "size", "source_size", "target", "taken"
    )
    for doc_id, text in texts.items():
        source_sizes[sources[doc_id]] += len(split(text))
        sampled_sizes[sources[doc_id]] += mix[doc_id][-1]
    targets = expected_mixture_targets(source_sizes)
    for doc_id, source in sources.items():
        assert mix[doc_id][:3] == pytest.approx(
            (len(split(texts[doc_id])), source_sizes[source], targets[source])
        )
    for source, target in targets.items():
        doc_sizes = [mix[doc_id][0] for doc_id in texts if sources[doc_id] == source]
        assert sampled_sizes[source] == pytest.approx(
            target, abs=sampling_tolerance(doc_sizes, target / source_sizes[source])
        )


def test_texts_without_boilerplate(spark, folder, texts):
    texts_by_line = defaultdict(set)
    for text in filter(None, texts.values()):
        for line in filter(split, text.split("\n")):
            texts_by_line[line].add(text)
    cleaned = collect_by_id(plans.texts_without_boilerplate(spark, folder), "text")
    remaining_lines = {
        line for text in filter(None, cleaned.values()) for line in text.split("\n")
    }
    unique_lines = {
        line
        for line, containing_texts in texts_by_line.items()
        if len(containing_texts) == 1
    }
    assert cleaned == dict(
        zip(texts, brute_force.remove_boilerplate(list(texts.values())))
    )
    assert all(len(texts_by_line[line]) < 3 for line in remaining_lines)
    assert len(unique_lines & remaining_lines) > 0.97 * len(unique_lines)


def test_language_model_scores_give_duplicate_texts_low_perplexity(
    spark, folder, texts
):
    perplexity = collect_by_id(plans.language_model_scores(spark, folder), "perplexity")
    text_counts = Counter(texts.values())
    long_doc_ids = [doc_id for doc_id, text in texts.items() if len(split(text)) > 50]
    unique_text_perplexities = sorted(
        perplexity[doc_id] for doc_id in long_doc_ids if text_counts[texts[doc_id]] == 1
    )
    assert perplexity.keys() == texts.keys()
    assert (
        max(
            perplexity[doc_id]
            for doc_id in long_doc_ids
            if text_counts[texts[doc_id]] > 1
        )
        < unique_text_perplexities[len(unique_text_perplexities) // 4]
    )


def test_shard_assignment(spark, folder, texts):
    assignments = collect_by_id(
        plans.shard_assignment(spark, folder), "shard", "shard_bytes", "byte_limit"
    )
    shard_sizes = Counter()
    for doc_id, text in texts.items():
        shard_sizes[assignments[doc_id][0]] += len((text or "").encode())
    assert all(
        shard_sizes[shard] == size <= limit
        for shard, size, limit in assignments.values()
    )


def test_spelling_variants(spark, folder, texts):
    counts = Counter(
        word
        for text in texts.values()
        for word in re.findall("[a-zÀ-ÿ]+", ascii_lower(text))
    )
    words = {
        word: count for word, count in counts.items() if len(word) >= 7 and count >= 2
    }
    assert rows(plans.spelling_variants(spark, folder)) == brute_force.variant_groups(
        words
    )


def test_predicted_languages_are_accurate_on_held_out_documents(spark, folder, texts):
    predictions = collect_by_id(
        plans.predicted_languages(spark, folder), "held_out", "lang_pred", "score"
    )
    assert predictions.keys() == texts.keys()
    for doc_id, (held_out, language, score) in predictions.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and (language != "und") == any(
            map(str.isalpha, texts[doc_id] or "")
        )
    true_labels = {
        n: language
        for n, language in _read_column(folder, "documents", "lang").items()
        if language and texts[n]
    }
    is_correct = [
        predictions[n][1] == language
        for n, language in true_labels.items()
        if predictions[n][0]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_token_alignment_summary(spark, folder, texts):
    summary_df = plans.token_alignment_summary(spark, folder)
    assert collect_by_id(
        summary_df, *summary_df.columns[1:]
    ) == brute_force.alignment_summaries(texts)

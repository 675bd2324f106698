"""Test every operator on nulls, duplicates, very long texts, column name collisions and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.helpers import create_df, rows
from tests.llm.helpers import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, generate_text
from waitlens.llm.corpus_perplexity import score_against_corpus
from waitlens.llm.decontamination import find_leaks, flag_contaminated
from waitlens.llm.language_id import identify_languages, train_language_models
from waitlens.llm.licenses import scan_licenses
from waitlens.llm.line_templates import drop_recurring_lines, find_recurring_lines
from waitlens.llm.mixing import plan_mix
from waitlens.llm.near_duplicates import mark_near_duplicates
from waitlens.llm.plans import default_mix_config
from waitlens.llm.quality_classifier import score_quality, train_quality_classifier
from waitlens.llm.quality_rules import apply_quality_rules, build_reference_profiles
from waitlens.llm.sharding import assign_shards
from waitlens.llm.toxicity import score_toxicity, train_toxicity
from waitlens.llm.vocabularies import PIECE_FILE, get_tokenizer_path

INTERNAL_COLUMN_NAMES = (
    "doc",
    "key",
    "words",
    "lines",
    "digest",
    "id",
    "node",
    "hash",
    "label",
    "count",
    "guess",
    "a.b",
)


def _make_labels():
    records = [
        (20, 1, 0),
        (20, 0, 1),
        (3, 0, 1),
        (0, 1, 0),
        (21, None, None),
        (None, 1, 1),
        (99, 1, 1),
    ]
    return create_df("doc_id bigint, quality int, toxic int", *records)


def _make_benchmark():
    return create_df(
        "item_id bigint, text string",
        (None, generate_text(1, 24)),
        (1, None),
        (2, ""),
        *[(3, generate_text(2, 24))] * 2,
    )


def _train_and_identify_languages(docs):
    return identify_languages(
        docs, train_language_models(docs, get_tokenizer_path(PIECE_FILE), iterations=1)
    )


# Operator name -> (function, one of the columns it adds).
OPERATORS = {
    "toxicity": (
        lambda docs: score_toxicity(docs, train_toxicity(docs, _make_labels())),
        "score",
    ),
    "quality_rules": (
        lambda docs: apply_quality_rules(docs, build_reference_profiles(docs)),
        "kept",
    ),
    "licenses": (scan_licenses, "n_words"),
    "near_duplicates": (mark_near_duplicates, "n_shingles"),
    "decontamination": (
        lambda docs: flag_contaminated(docs, find_leaks(docs, _make_benchmark())),
        "contaminated",
    ),
    "quality_classifier": (
        lambda docs: score_quality(
            docs, train_quality_classifier(docs, _make_labels())
        ),
        "score",
    ),
    "mixing": (lambda docs: plan_mix(docs, default_mix_config()), "copies"),
    "line_templates": (
        lambda docs: drop_recurring_lines(docs, find_recurring_lines(docs)),
        "n_dropped",
    ),
    "sharding": (assign_shards, "shard_bytes"),
    "language_id": (_train_and_identify_languages, "lang_pred"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_extra_columns_and_overwrites_output_column(name):
    operator, output_column = OPERATORS[name]
    docs = create_df(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS).withColumns(
        {column: lit("mine") for column in (*INTERNAL_COLUMN_NAMES, output_column)}
    )
    result_df = operator(docs)
    passthrough_columns = [
        f"`{column}`" for column in docs.columns if column != output_column
    ]
    actual = rows(result_df, *passthrough_columns, output_column)
    assert [record[:-1] for record in actual] == rows(docs, *passthrough_columns)
    assert not {None, "mine"} & {record[-1] for record in actual}
    assert len(set(result_df.columns)) == len(result_df.columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(name):
    operator, output_column = OPERATORS[name]
    assert rows(operator(create_df(DOCUMENT_SCHEMA)), "doc_id", output_column) == []


def test_language_model_scores_edge_case_rows_and_ignores_extra_columns():
    docs = create_df(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in ("chunk", "n_words", "words")}
    )
    scores = rows(score_against_corpus(docs), "doc_id", "n_words", "perplexity")
    assert [record[:1] for record in scores] == rows(docs, "doc_id")
    assert all(
        (perplexity is None) == (n_words == 0) for _, n_words, perplexity in scores
    )
    assert scores[-1][:2] == (21, 60_000)
    assert rows(score_against_corpus(create_df(DOCUMENT_SCHEMA))) == []

"""Test the corpus pipeline stage by stage and end to end."""

from __future__ import annotations

from collections import Counter
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from corpus_pipeline import STAGES, run
from tests.helpers import create_df, rows, values
from tests.llm.helpers import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, generate_text
from waitlens.llm.sharding import assign_shards, write_shards
from waitlens.scratch import materialize

_GOOD, _JUNK = range(100, 190), range(200, 230)
_COPY, _NEAR_COPY, _LEAK = 300, 301, 302


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: generate_text(n, n) for n in _GOOD} | {
        n: generate_text(n).upper().replace(" ", "!! ") for n in _JUNK
    }
    texts |= {
        _COPY: texts[100],
        _NEAR_COPY: f"{texts[101]} The end.",
        _LEAK: f"{generate_text(7)} {generate_text(8, 24)}",
    }
    input_dfs = {
        "documents": create_df(
            DOCUMENT_SCHEMA,
            *[(n, text, "en", "abc"[n % 3]) for n, text in texts.items()],
        ),
        "labels": create_df(
            "doc_id bigint, quality int",
            *[(n, int(n in _GOOD)) for n in (*_GOOD, *_JUNK)],
        ),
        "benchmark": create_df(
            "item_id bigint, text string", (0, generate_text(8, 24))
        ),
    }
    for name, df in input_dfs.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_stages_produce_expected_rows_and_match_end_to_end_run(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids_by_stage = []
    for name, step in STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs = materialize(step(spark, docs, tables), name)
        ids_by_stage.append(values(docs, "doc_id"))
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        ids_by_stage
    )
    assert filtered_ids == [*_GOOD, _COPY, _NEAR_COPY, _LEAK]
    assert deduplicated_ids == [*_GOOD, _LEAK]
    assert decontaminated_ids == list(_GOOD)
    copy_counts = Counter(mixed_ids)
    assert [
        {copy_counts[n] for n in _GOOD if n % 3 == source} for source in range(3)
    ] == [{2}, {1, 2}, {0, 1}]
    assert sharded_ids == mixed_ids
    assert docs.filter("shard_bytes > byte_limit").isEmpty()
    assert rows(run(spark, tables)) == rows(docs)


@pytest.mark.parametrize(("name", "step"), STAGES)
def test_stages_return_edge_case_rows_unchanged_and_accept_empty_input(
    spark, tables, name, step
):
    extra_columns = {
        column: lit("mine")
        for column in ("score", "kept", "key", "doc", "copy", "copies", "size", "hash")
    }
    docs = create_df(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS).withColumns(extra_columns)
    result_df = step(spark, docs, tables)
    assert result_df.columns == docs.columns or name == "sharding"
    row_counts = Counter(rows(result_df, *docs.columns))
    assert row_counts.keys() <= set(rows(docs))
    [duplicate_row] = [row for row, count in Counter(rows(docs)).items() if count == 2]
    assert row_counts[duplicate_row] == {"near_dedup": 1, "source_mixing": 4}.get(
        name, 2
    )
    assert {20, 21} <= {doc_id for doc_id, *_ in row_counts}
    assert rows(step(spark, docs.limit(0), tables)) == []


def test_sharding_stage_splits_oversized_corpus_into_writable_shards(
    spark, tables, tmp_path
):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    with patch(
        "corpus_pipeline.assign_shards", partial(assign_shards, max_bytes=20_000)
    ):
        write_shards(
            dict(STAGES)["sharding"](spark, docs.union(docs), tables),
            f"{tmp_path}/shards",
        )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    shard_sizes = values(
        written_df.groupBy("shard").agg(F.sum(octet_length("text")).alias("size")),
        "size",
    )
    assert len(shard_sizes) > 10 and max(shard_sizes) <= 20_000
    assert rows(written_df, *docs.columns) == rows(docs.union(docs))

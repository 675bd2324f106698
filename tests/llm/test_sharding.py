"""Test extendible-hash sharding against a reference that splits buckets recursively."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import xxhash64

from tests.helpers import create_df, rows
from tests.llm.helpers import DOCUMENT_SCHEMA, collect_by_id, documents
from waitlens.llm.documents import row_key
from waitlens.llm.sharding import assign_shards, write_shards


def _expected_shards(
    entries: list[tuple[int, str, int]], byte_limit: int, prefix: str = ""
) -> dict:
    """Map each document ID to (shard, shard_bytes), given (doc_id, hash_bits, n_bytes) entries."""
    total_bytes = sum(n_bytes for *_, n_bytes in entries)
    if total_bytes <= byte_limit or len(entries) == 1:
        return {doc_id: (f"s{prefix}", total_bytes) for doc_id, *_ in entries}
    child_buckets = [
        [entry for entry in entries if entry[1].startswith(prefix + bit)]
        for bit in "01"
    ]
    return _expected_shards(
        child_buckets[0], byte_limit, f"{prefix}0"
    ) | _expected_shards(child_buckets[1], byte_limit, f"{prefix}1")


@pytest.fixture(scope="module")
def docs():
    return documents(*["é" * (n % 50) for n in range(1500)], None, "x" * 9000)


@pytest.mark.parametrize("limit", [100, 5000, 10**9])
def test_only_oversized_buckets_are_split(docs, limit):
    hashed_rows = docs.select("doc_id", xxhash64(row_key()), "text").collect()
    entries = [
        (doc_id, f"{row_hash % 2**64:064b}", len((text or "").encode()))
        for doc_id, row_hash, text in hashed_rows
    ]
    assert collect_by_id(
        assign_shards(docs, limit, min_shards=1), "shard", "shard_bytes"
    ) == _expected_shards(entries, limit)


def test_duplicate_texts_are_distributed_but_duplicate_rows_share_a_shard():
    same_text_rows = [(n, "same text", "en", "web") for n in range(300)]
    sharded_rows = assign_shards(
        create_df(
            DOCUMENT_SCHEMA, *same_text_rows, *[(-1, "same text", "en", "web")] * 150
        ),
        200,
    ).collect()
    assert {row.doc_id for row in sharded_rows if row.shard_bytes > row.byte_limit} == {
        -1
    }


def test_written_shards_preserve_all_rows_and_respect_min_shards(spark, docs, tmp_path):
    sharded_df = assign_shards(docs, min_shards=4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == rows(sharded_df)
    assert len(list(tmp_path.glob("shards/shard=*"))) >= 4


def test_assignments_are_stable_as_corpus_grows_below_fixed_default_limit(docs):
    subset_shards, full_shards = (
        collect_by_id(assign_shards(df), "shard", "byte_limit")
        for df in (docs.filter("doc_id < 100"), docs)
    )
    assert {limit for _, limit in full_shards.values()} == {256 << 20}
    assert subset_shards.items() <= full_shards.items()


def test_empty_table_round_trips(spark, tmp_path):
    sharded_df = assign_shards(create_df(DOCUMENT_SCHEMA))
    write_shards(sharded_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert (written_df.columns, written_df.count()) == (sharded_df.columns, 0)

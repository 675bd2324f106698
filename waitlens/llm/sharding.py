"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

Each shard is identified by a hash prefix. A bucket splits on its next bit only if it exceeds the byte limit, so
with a fixed limit, growing the corpus only reassigns documents in shards that overflow.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from waitlens.llm.documents import (
    row_key,
    prefix_input_columns,
    restore_input_columns,
    whole_text,
)
from waitlens.scratch import materialize

_HASH_BITS = 60
_BITS_PER_PASS = 10


def _bit_prefix(col_name: str, bit_width: int, depth: Column | int) -> Column:
    """Return the leading `depth` bits of a column of `bit_width`-bit values."""
    return call_function("shiftright", col(col_name), lit(bit_width) - depth)


def _bucket_aggregates() -> list[Column]:
    return [
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]


def _split_buckets(entries_df: DataFrame, min_depth: int, byte_limit: int) -> DataFrame:
    """Split the oversized buckets at `min_depth` by up to `_BITS_PER_PASS` bits and return the resulting buckets.

    Entries are aggregated once into cells at the maximum depth, then rolled up into shallower buckets. Each cell
    is assigned to its shallowest bucket that needs no split. Cells that need further splitting are flagged `splits`.
    """
    max_depth = min_depth + _BITS_PER_PASS
    hash_ranges_df = entries_df.withColumns(
        {"lowest": col("hash"), "highest": col("hash")}
    )
    cells_df = hash_ranges_df.groupBy(
        _bit_prefix("hash", _HASH_BITS, max_depth).alias("cell")
    ).agg(*_bucket_aggregates())
    prefixes_df = cells_df.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    prefixes_df = prefixes_df.withColumn(
        "prefix", _bit_prefix("cell", max_depth, col("depth"))
    )
    buckets_df = prefixes_df.groupBy("depth", "prefix").agg(
        *_bucket_aggregates(), collect_list("cell").alias("cells")
    )
    needs_split = (col("bytes") > byte_limit) & (col("lowest") < col("highest"))
    candidates_df = buckets_df.withColumn(
        "bucket", struct(needs_split.alias("splits"), "depth", "prefix", "bytes")
    )
    candidates_df = candidates_df.filter(
        ~needs_split | (col("depth") == max_depth)
    ).select(explode("cells").alias("cell"), "bucket")
    return (
        candidates_df.groupBy("cell")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket.*")
        .distinct()
    )


def build_directory(entries_df: DataFrame, byte_limit: int) -> DataFrame:
    """Return the `depth`, `prefix` and `bytes` of each non-empty bucket, given entries with `hash` and `bytes`."""
    leaf_bucket_dfs = []
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        buckets_df = materialize(
            _split_buckets(entries_df, min_depth, byte_limit), "buckets"
        )
        leaf_bucket_dfs.append(buckets_df.filter("NOT splits").drop("splits"))
        oversized_df = buckets_df.filter("splits").select("prefix")
        if oversized_df.isEmpty():
            break
        join_condition = _bit_prefix(
            "hash", _HASH_BITS, min_depth + _BITS_PER_PASS
        ) == col("prefix")
        entries_df = entries_df.join(oversized_df, join_condition, "left_semi")
    return reduce(DataFrame.unionByName, leaf_bucket_dfs)


def _assign_buckets(df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Add each row's `bucket`.

    The join key is the hash prefix at the minimum bucket depth, and each slot lists the few buckets sharing that
    prefix. This prevents a single very deep bucket from repeatedly doubling the directory size.
    """
    slot_bits = directory_df.agg(F.min("depth")).first()[0] or 0
    slot = call_function("shiftright", col("prefix"), col("depth") - slot_bits)
    slots_df = directory_df.groupBy(slot.alias("slot")).agg(
        collect_list(struct(*directory_df.columns)).alias("buckets")
    )
    joined_df = df.withColumn("slot", _bit_prefix("hash", _HASH_BITS, slot_bits)).join(
        materialize(slots_df, "directory"), "slot"
    )
    matching_buckets = F.filter(
        "buckets",
        lambda bucket: _bit_prefix("hash", _HASH_BITS, bucket["depth"])
        == bucket["prefix"],
    )
    return joined_df.withColumn("bucket", matching_buckets[0])


def assign_shards(
    docs: DataFrame, max_bytes: int = 256 << 20, min_shards: int = 1
) -> DataFrame:
    """Add each document's `shard`, such as "s0110", so that no shard's texts exceed `byte_limit` UTF-8 bytes.

    The limit is `max_bytes`, regardless of corpus size. To read a small corpus in parallel, increase `min_shards`:
    the limit is then capped at the total size divided by `min_shards`, so it changes as the corpus grows. Also adds
    `n_bytes`, `shard_depth` (the prefix length), `shard_bytes` and `byte_limit`.

    The hash covers both id and text, so duplicate texts and null ids don't cause skew, while duplicate rows land
    in the same shard. A shard exceeds the limit only if it consists of a single document and its duplicate rows.
    Empty and null texts count as 0 bytes. Existing columns with the output names are overwritten, and empty input
    produces empty output.
    """
    if max_bytes < 1 or min_shards < 1:
        raise ValueError("max_bytes and min_shards must be positive")
    hashed_df = prefix_input_columns(
        docs,
        hash=shiftrightunsigned(xxhash64(row_key()), 64 - _HASH_BITS),
        n_bytes=octet_length(whole_text()).cast("long"),
    )
    entries_df = materialize(
        hashed_df.select("hash", col("n_bytes").alias("bytes")), "shard-entries"
    )
    byte_limit = max_bytes
    if min_shards > 1:
        total_bytes = entries_df.agg(F.sum("bytes")).first()[0] or 1
        byte_limit = min(byte_limit, math.ceil(total_bytes / min_shards))
    sharded_df = _assign_buckets(
        hashed_df, build_directory(entries_df, byte_limit)
    ).withColumns(
        {
            "shard": concat(
                lit("s"), lpad(F.bin("bucket.prefix"), col("bucket.depth"), "0")
            ),
            "shard_depth": col("bucket.depth"),
            "shard_bytes": col("bucket.bytes"),
            "byte_limit": lit(byte_limit).cast("long"),
        }
    )
    return restore_input_columns(
        sharded_df, "n_bytes", "shard", "shard_depth", "shard_bytes", "byte_limit"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by `shard`. `path` must not already exist.

    An empty DataFrame has no shards, so it is written as a single zero-row file to preserve the schema.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    if sharded_df.isEmpty():
        sharded_df.limit(0).write.mode("append").parquet(path)

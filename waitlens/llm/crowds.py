"""Split oversized MinHash LSH buckets into smaller ones instead of truncating them.

Pages generated from the same template collide in buckets by the thousand even though few are near-duplicates, and they
have no rare shingles to distinguish them. These buckets are split on additional signature rows. Each split has several
branches that use different rows, so a similar pair is more likely to gain a shared bucket than to lose one (Christiani
and Pagh, "Set similarity search beyond MinHash", 2017).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    count,
    explode,
    get,
    lit,
    pmod,
    xxhash64,
)

from waitlens.llm import minhash, tokens
from waitlens.llm.documents import skew_join_summary
from waitlens.scratch import materialize

MAX_SPLITS = 3
_NUM_BRANCHES = 4
_MAX_ROWS_PER_SPLIT = 12
_EXTRA_SIGNATURE_ROWS = 256


def rows_per_split(similarity: float) -> int:
    """Return the maximum signature rows per split that give a pair at `similarity` >= 1.2 expected shared buckets."""
    return max(
        num_rows
        for num_rows in range(1, _MAX_ROWS_PER_SPLIT + 1)
        if _NUM_BRANCHES * similarity**num_rows >= 1.2
    )


def _extra_signatures(shingle_sets: DataFrame) -> DataFrame:
    """Compute an extra MinHash signature (`further`) for each `node`, keeping one byte per value.

    It uses a different permutation from the LSH bands.
    """
    probe_order = minhash.build_probe_order(_EXTRA_SIGNATURE_ROWS)

    def compute_signatures(batch: pa.Array) -> pa.Array:
        shingles = tokens.mix64(batch.flatten().to_numpy().view(np.uint64))
        min_hashes = minhash.signatures(
            shingles, batch.value_lengths().to_numpy(), probe_order
        )
        return tokens.to_list_array(
            min_hashes.astype(np.int8).ravel(), [_EXTRA_SIGNATURE_ROWS] * len(batch)
        )

    return materialize(
        shingle_sets.select(
            "node",
            arrow_udf(compute_signatures, "array<tinyint>")("shingles").alias(
                "further"
            ),
        ),
        "signatures",
    )


def _sub_bucket(branch: int, num_rows: int) -> Column:
    """Return a node's sub-bucket key. Signature rows are sampled independently for each `bucket` and `branch`."""
    row_indices = [
        pmod(F.hash("bucket", lit(branch), lit(row)), _EXTRA_SIGNATURE_ROWS)
        for row in range(num_rows)
    ]
    return xxhash64(
        "bucket", lit(branch), *[get("further", row) for row in row_indices]
    )


def split_buckets(
    members: DataFrame, shingle_sets: DataFrame, similarity: float, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split the buckets in `members` (`bucket`, `node`, `hub`) until each has at most `max_bucket_size` nodes.

    `shingle_sets` holds the `shingles` of those nodes. Buckets with a single hub are already connected and are dropped.
    Returns the members of the small buckets and the members of buckets still oversized after `MAX_SPLITS` splits.
    """
    signatures = _extra_signatures(shingle_sets)
    small_dfs = []
    num_rows = rows_per_split(similarity)
    for _ in range(MAX_SPLITS + 1):
        has_multiple_hubs = (F.min("hub") < F.max("hub")).alias("mixed")
        bucket_stats = (
            members.groupBy("bucket")
            .agg((count("*") > max_bucket_size).alias("large"), has_multiple_hubs)
            .filter("mixed")
        )
        flagged_df = materialize(
            skew_join_summary(members, bucket_stats.drop("mixed"), "bucket"),
            "split-buckets",
        )
        small_dfs.append(flagged_df.filter("NOT large"))
        large_df = flagged_df.filter("large")
        if large_df.isEmpty():
            break
        sub_buckets = explode(
            array(*[_sub_bucket(branch, num_rows) for branch in range(_NUM_BRANCHES)])
        )
        members = large_df.join(signatures, "node").select(
            sub_buckets.alias("bucket"), "node", "hub"
        )
    return reduce(DataFrame.unionByName, small_dfs).drop("large"), large_df.drop(
        "large"
    )

"""Score a corpus with a stupid-backoff model trained on itself, using one shuffle for both counting and lookup.

As in Brants et al. (2007), the count tables are hash-partitioned by word pair. Each word of the corpus is shuffled
once, as a *window* with its neighbours. All occurrences of an n-gram around that pair are then co-located in one
partition, so Spark aggregates the windows into count tables and joins them back without another shuffle.

A score is count(n-gram) / count(context), and the two counts may be in different partitions. But a document's score is
a sum of logarithms, so each window contributes the numerator of its own word and the denominator of the next one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    greatest,
    lit,
    log,
    log10,
    posexplode_outer,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from waitlens.llm import tokens
from waitlens.llm.documents import skew_join_summary, settle, whole_text
from waitlens.llm.language_model import (
    document_key,
    aggregate_scores,
    with_vocabulary_join_hint,
    with_perplexity,
)
from waitlens.operators.frames import compute_once
from waitlens.scratch import materialize

# Target number of windows that one task counts and joins, which bounds the size of its hash tables.
PARTITION_WINDOWS = 1_500_000
_BUCKETS_PER_PARTITION = 16
_SLICE_BYTES = 1 << 20
# A task buffers this many windows per bucket before bundling them, up to a total of about 140 MB.
_BUNDLE_WINDOWS = 512
_GATHERED_WINDOWS = 2_000_000
# To detect skew, pairs that occur at least this often in a slice are counted exactly; the rest are sampled by stride.
_NOTABLE_IN_SLICE = 8
_STRIDE = 1024
_SETTINGS = {
    # Lets a join use inputs that are partitioned by a subset of the join keys, instead of shuffling them again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Keeps the bundle structs unpruned, so that the count tables and the lookup can reuse the same shuffle.
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "false",
    # Key cardinality is too high for the small first-level hash map, which would only add a miss per row.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def _window_offsets(order: int) -> range:
    return range(-max(order - 1, 1), 2)


def _ngram_offsets(order: int) -> dict[str, range]:
    """Return the offsets of the n-grams that contain a window's pair and end at its word or at the next word."""
    current_offsets = {
        f"this_{length}": range(1 - length, 1) for length in range(2, order + 1)
    }
    return current_offsets | {
        f"next_{length}": range(2 - length, 2) for length in range(3, order + 1)
    }


class _HashedBatch:
    """Word hashes for a batch of texts, and the hash of the pair ending at each word."""

    def __init__(self, texts: pa.Array):
        words = tokens.split_normalized_words(texts)
        self.hashes = words.hashes()
        self.owners = tokens.segment_ids(words.per_text)
        self.bounds = tokens.sizes_to_offsets(words.per_text)
        prev_hashes = np.roll(self.hashes, 1)
        prev_hashes[self.bounds[:-1][words.per_text > 0]] = 0
        self.pairs = tokens.combine_hashes(prev_hashes, self.hashes)

    def windows(self, at: np.ndarray, order: int) -> dict[str, np.ndarray]:
        """Return the word and n-gram hashes around the positions `at`, with their counts within the same text.

        An n-gram that crosses a text boundary has 0 for both its hash and its count.
        """
        text_indices = self.owners[at]
        words_before = at - self.bounds[text_indices]
        words_after = self.bounds[text_indices + 1] - 1 - at
        words = {
            offset: self.hashes.take(at + offset, mode="clip")
            for offset in _window_offsets(order)
        }
        fields = {"before": words[-1].view(np.int64), "word": words[0].view(np.int64)}
        unigram_counts = tokens.count_occurrences(
            tokens.combine_hashes(self.owners.view(np.uint64), self.hashes)
        ).astype(np.int32)
        fields |= {
            "own_before": unigram_counts.take(at - 1, mode="clip"),
            "own_word": unigram_counts[at],
        }
        for name, offsets in _ngram_offsets(order).items():
            in_bounds = (words_before >= -offsets[0]) & (words_after >= offsets[-1])
            ngram_hashes = (
                tokens.mix64(
                    tokens.combine_hashes(*[words[offset] for offset in offsets])
                )
                * in_bounds
            )
            in_doc_counts = np.zeros(len(at), np.int32)
            in_doc_counts[in_bounds] = tokens.count_occurrences(
                tokens.combine_hashes(text_indices.view(np.uint64), ngram_hashes)[
                    in_bounds
                ]
            )
            fields |= {name: ngram_hashes.view(np.int64), f"own_{name}": in_doc_counts}
        return fields

    def pair_estimates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a weighted sample of pairs. Summed over many slices, the weights approximate a skewed pair's count."""
        pairs, counts = np.unique(self.pairs, return_counts=True)
        is_frequent = counts >= _NOTABLE_IN_SLICE
        sample_counts = np.diff(
            tokens.sizes_to_offsets(counts * ~is_frequent) // _STRIDE
        )
        weights = np.where(is_frequent, counts, sample_counts * _STRIDE)
        return pairs[weights > 0], weights[weights > 0]


def _iter_hashed_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _HashedBatch]]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in tokens.iter_slices(batch["text"], _SLICE_BYTES)
    )
    return ((chunk, _HashedBatch(chunk["text"])) for chunk in chunks)


def _count_words_and_pairs(texts_df: DataFrame) -> DataFrame:
    """Return the `total` per word `hash`. Rows with `is_pair` hold estimated pair counts, used only to detect skew."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashed_batch in _iter_hashed_batches(batches):
            counts = {
                False: np.unique(hashed_batch.hashes, return_counts=True),
                True: hashed_batch.pair_estimates(),
            }
            for is_pair, (hashes, totals) in counts.items():
                flags = np.full(len(totals), is_pair)
                yield pa.record_batch(
                    {"is_pair": flags, "hash": hashes.view(np.int64), "total": totals}
                )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_batches, "is_pair boolean, hash bigint, total bigint"
    )
    return settle(
        partial_counts_df.groupBy("is_pair", "hash").agg(F.sum("total").alias("total")),
        "census",
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of `size`. Only the last batch may be smaller."""
    buffer, remaining = [], size
    for batch in batches:
        while len(batch) >= remaining:
            full_batch = pa.concat_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = size
            yield full_batch
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < size:
        yield pa.concat_batches(buffer)


def _bundle_windows(
    texts_df: DataFrame,
    order: int,
    buckets: int,
    pair_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Pack the `windows` selected by `pair_filter` into one array per field and hash `bucket`, to reduce shuffle cost.

    A larger corpus has both more slices and more buckets, so a bundle spans as many slices as are needed to fill it.
    """
    hash_fields = ["before", "word", *_ngram_offsets(order)]
    field_types = dict.fromkeys(["doc", *hash_fields], LongType()) | {
        f"own_{name}": IntegerType() for name in hash_fields
    }

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashed_batch in _iter_hashed_batches(batches):
            positions = np.flatnonzero(pair_filter(hashed_batch.pairs))
            bucket_ids = ((hashed_batch.pairs[positions] >> 32) % buckets).astype(
                np.min_scalar_type(buckets)
            )
            fields = {
                "doc": batch["doc"].take(hashed_batch.owners[positions]),
                **hashed_batch.windows(positions, order),
            }
            yield pa.record_batch({"bucket": bucket_ids, **fields})

    def bundle_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(
            assign_buckets(batches), min(buckets * _BUNDLE_WINDOWS, _GATHERED_WINDOWS)
        ):
            bucket_ids = batch["bucket"].to_numpy()
            sort_indices = np.argsort(bucket_ids, kind="stable")
            bucket_ids = bucket_ids[sort_indices].astype(np.int32)
            offsets = tokens.sizes_to_offsets(tokens.run_lengths(bucket_ids)).astype(
                np.int32
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, batch[name].to_numpy()[sort_indices])
                for name in field_types
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[offsets[:-1]],
                    "windows": pa.StructArray.from_arrays(list_arrays, field_types),
                }
            )

    # Arrays declared with containsNull=False are copied and sorted as primitives.
    windows_schema = StructType(
        [
            StructField(name, ArrayType(data_type, containsNull=False))
            for name, data_type in field_types.items()
        ]
    )
    return texts_df.mapInArrow(
        bundle_by_bucket,
        StructType().add("bucket", IntegerType()).add("windows", windows_schema),
    )


def _count_window_ngrams(windows: DataFrame, name: str) -> DataFrame:
    """Count the n-grams in column `name`. Those that occur only once are dropped, as no other document has them."""
    by_ngram = windows.filter(col(f"own_{name}") > 0).groupBy(name)
    return by_ngram.agg(count("*").alias(f"total_{name}")).filter(
        col(f"total_{name}") > 1
    )


def _count_ngrams_by_bucket(bundles: DataFrame, name: str) -> DataFrame:
    """Compute `_count_window_ngrams` per bucket. Without skewed pairs, a bucket is at most about one partition in size.

    Most n-grams occur once. Sorting a bucket's hashes groups the repeated ones into runs, and only the first and last
    element of each run reach the aggregation.
    """
    collected_df = bundles.groupBy("bucket").agg(
        collect_list(f"windows.{name}").alias("parts")
    )
    sorted_df = compute_once(collected_df, grams=sort_array(flatten("parts")))
    exploded_df = sorted_df.select(
        "bucket", "grams", posexplode_outer("grams").alias("at", name)
    )
    equals_prev, equals_next = (
        col(name).eqNullSafe(get("grams", col("at") + step)) for step in (-1, 1)
    )
    run_bounds_df = exploded_df.filter((col(name) != 0) & (equals_prev != equals_next))
    return run_bounds_df.groupBy("bucket", name).agg(
        (F.max("at") - F.min("at") + 1).cast("long").alias(f"total_{name}")
    )


def _explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode the bundles into one row per window."""
    fields = [
        name for name in bundles.schema["windows"].dataType.names if name != "doc"
    ]
    arrays_df = bundles.select("bucket", "windows.*")
    exploded_df = arrays_df.select(
        "bucket", *fields, posexplode_outer("doc").alias("at", "doc")
    )
    return exploded_df.select(
        "bucket", "doc", *[get(name, "at").alias(name) for name in fields]
    )


def _join_counts_by_partition(
    bundles: DataFrame, order: int, partitions: int
) -> DataFrame:
    """Add the n-gram totals to each window, counting and joining within each hash partition."""
    # Otherwise the joins would infer this filter for the count tables only, preventing reuse of the windows' shuffle.
    partitioned_df = bundles.filter("bucket IS NOT NULL").repartition(
        partitions, "bucket"
    )

    def join_counts(df: DataFrame, name: str) -> DataFrame:
        return df.join(
            _count_ngrams_by_bucket(partitioned_df, name).hint("shuffle_hash"),
            ["bucket", name],
            "left",
        )

    return reduce(join_counts, _ngram_offsets(order), _explode_bundles(partitioned_df))


def _join_spread(bundles: DataFrame, order: int) -> DataFrame:
    """Add the n-gram totals for pairs too frequent for one task, using partial aggregation and skew joins."""
    windows = materialize(_explode_bundles(bundles), "crowded-windows")

    def join_counts(df: DataFrame, name: str) -> DataFrame:
        return skew_join_summary(df, _count_window_ngrams(windows, name), name, "left")

    return reduce(join_counts, _ngram_offsets(order), windows)


def _partial_scores(
    windows: DataFrame, vocabulary_df: DataFrame, order: int, backoff: float
) -> DataFrame:
    """Aggregate joined windows into partial scores per `doc`. The `n_single` unigrams still lack their denominator."""

    def count_in_other_docs(total_col: str, in_doc_count: Column) -> Column:
        return when(col(total_col) > in_doc_count, col(total_col) - in_doc_count)

    ngram_counts = {
        name: count_in_other_docs(f"total_{name}", col(f"own_{name}"))
        for name in _ngram_offsets(order)
    }
    lengths = range(order, 1, -1)
    null_count = lit(None).cast("long")
    misses = [
        (col(f"own_this_{length}") > 0) & ngram_counts[f"this_{length}"].isNull()
        for length in lengths
    ]
    context_counts = [
        when(
            ngram_counts[f"next_{length}"].isNotNull(),
            ngram_counts[f"this_{length - 1}"],
        )
        for length in lengths[:-1]
    ]
    is_unigram = ngram_counts.get("this_2", null_count).isNull()
    # A known pair's count is divided by its first word's count; an unknown pair backs off to its second word's count.
    matched_df = windows.select(
        "doc",
        is_unigram.alias("single"),
        when(is_unigram, col("word")).otherwise(col("before")).alias("hash"),
        when(is_unigram, col("own_word")).otherwise(col("own_before")).alias("own"),
        ngram_counts.get("this_2", null_count).alias("pair"),
        coalesce(
            *[ngram_counts[f"this_{length}"] for length in lengths[:-1]], null_count
        ).alias("longer"),
        ngram_counts.get(f"this_{order}", null_count).isNotNull().alias("full"),
        (
            math.prod(
                (when(miss, backoff).otherwise(1.0) for miss in misses), start=lit(1.0)
            )
            / coalesce(*context_counts, lit(1))
        ).alias("factor"),
    ).join(vocabulary_df, "hash", "left")
    word_count = count_in_other_docs("total", col("own"))
    ratio = coalesce(
        "longer", col("pair") / word_count, word_count, lit(backoff)
    ) * col("factor")
    return matched_df.groupBy("doc").agg(
        count("*").alias("n_words"),
        (F.sum(log(ratio)) / math.log(10)).alias("log10_score"),
        count_if(col("full") if order > 1 else word_count.isNotNull()).alias(
            "n_full_matches"
        ),
        count_if(col("single") & word_count.isNull()).alias("n_unknown"),
        count_if("single").alias("n_single"),
    )


@contextmanager
def _colocated_join_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `_SETTINGS`, which affect only performance."""
    original_conf = {name: spark.conf.get(name) for name in _SETTINGS}
    try:
        for name, value in _SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def score_against_corpus(
    docs: DataFrame, order: int = 3, backoff: float = 0.4, passes: int = 4
) -> DataFrame:
    """Score each full document with a leave-one-out model of the corpus, as `score_documents` does with `leave_out`.

    Returns one row per input row with `doc_id`, `n_words`, `log10_score`, `n_full_matches`, `n_unknown` and
    `perplexity`. A text that is null or has no words gets zeros and a null perplexity. Duplicate rows count as separate
    documents, and null ids pass through. Other columns are ignored, and an empty input produces no rows.

    The pairs are split by hash into sequential `passes`; more passes use less disk and give the same result. Skewed
    pairs, with more than one partition's share of the windows, get a separate pass. They are fewer than the partitions.
    """
    spark = docs.sparkSession
    texts_df = docs.select(document_key(), whole_text().alias("text"))
    counts_df = _count_words_and_pairs(texts_df)
    word_counts_df = counts_df.filter("NOT is_pair").drop("is_pair")
    total_words = word_counts_df.agg(F.sum("total")).first()[0] or 0
    vocabulary_df = with_vocabulary_join_hint(word_counts_df.filter("total > 1"))
    partitions = max(
        math.ceil(total_words / passes / PARTITION_WINDOWS),
        spark.sparkContext.defaultParallelism,
    )
    skew_threshold = (
        total_words
        / passes
        / max(partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    skewed_pairs = (
        counts_df.filter(col("is_pair") & (col("total") > skew_threshold))
        .select("hash")
        .collect()
    )
    skewed_broadcast = spark.sparkContext.broadcast(
        np.array([pair for (pair,) in skewed_pairs], np.int64).view(np.uint64)
    )

    def is_skewed(pairs: np.ndarray) -> np.ndarray:
        return np.isin(pairs, skewed_broadcast.value)

    def build_pass_windows(pass_index: int) -> DataFrame:
        def is_in_pass(pairs: np.ndarray) -> np.ndarray:
            return ((pairs & 0xFFFFFFFF) * passes >> 32 == pass_index) & ~is_skewed(
                pairs
            )

        return _join_counts_by_partition(
            _bundle_windows(
                texts_df, order, partitions * _BUCKETS_PER_PARTITION, is_in_pass
            ),
            order,
            partitions,
        )

    def materialize_scores(windows: DataFrame) -> DataFrame:
        return settle(_partial_scores(windows, vocabulary_df, order, backoff), "sums")

    with _colocated_join_settings(spark):
        partial_score_dfs = [
            materialize_scores(build_pass_windows(pass_index))
            for pass_index in range(passes)
        ]
    if skewed_pairs:
        partial_score_dfs.append(
            materialize_scores(
                _join_spread(
                    _bundle_windows(texts_df, order, _BUCKETS_PER_PARTITION, is_skewed),
                    order,
                )
            )
        )
    scores_df = aggregate_scores(docs, reduce(DataFrame.union, partial_score_dfs))
    words_in_other_docs = greatest(total_words - col("n_words"), lit(1))
    return with_perplexity(
        scores_df.withColumn(
            "log10_score",
            col("log10_score") - col("n_single") * log10(words_in_other_docs),
        ).drop("n_single")
    )

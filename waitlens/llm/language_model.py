"""Score documents with a distributed stupid-backoff n-gram model (Brants et al., 2007).

The model is one hash-partitioned count table per n-gram length, so it never has to fit on a single machine. Documents
are exploded into n-grams, joined with the count tables, and aggregated per document.

A word's score depends on the longest known n-gram ending at that word, which would normally require the counts for all
lengths in the same row. In log space, however, the score is a telescoping sum: the unigram score plus one correction
for each longer n-gram. An unknown n-gram adds one backoff penalty. A known n-gram replaces the shorter n-gram's
relative frequency with its own, and its table row stores the counts for both. Each length can therefore be joined
independently, and the n-grams never need to be sorted back into text order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    ifnull,
    lit,
    log10,
    try_divide,
    when,
    xxhash64,
)

from waitlens.llm import tokens
from waitlens.llm.documents import row_key, settle, whole_text
from waitlens.scratch import materialize

# Maps each n-gram part to the number of words trimmed from the (start, end) of the full n-gram.
_NGRAM_PARTS = {
    "whole": (0, 0),
    "context": (0, 1),
    "tail": (1, 0),
    "tail_context": (1, 1),
}
# Maximum number of unigram counts to broadcast (about 100 MB).
BROADCAST_LIMIT = 2_000_000


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for a corpus of `total_words` words. `tables[n - 1]` holds the n-gram table's hash partitions.

    Each row has the n-gram's hash (`gram`), its count (`whole`) and, for n >= 2, the other `_NGRAM_PARTS` counts.
    """

    tables: tuple[tuple[DataFrame, ...], ...]
    total_words: int


def document_key() -> Column:
    """Return `doc`, the grouping key for per-document metrics. Only rows with the same id and text share a key."""
    return xxhash64(row_key()).alias("doc")


def with_vocabulary_join_hint(vocab_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the unigram table has at most `BROADCAST_LIMIT` rows, otherwise a sort-merge join."""
    return vocab_df.hint(
        "broadcast" if vocab_df.count() <= BROADCAST_LIMIT else "merge"
    )


def _part_names(length: int) -> list[str]:
    return list(_NGRAM_PARTS)[: 2 if length == 1 else 4]


def _word_columns(length: int, part: str = "whole") -> list[str]:
    trim_start, trim_end = _NGRAM_PARTS[part]
    return [f"word_{position}" for position in range(trim_start, length - trim_end)]


def _count_ngrams_per_text(
    hashes: np.ndarray, words_per_text: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-text count of the n-gram starting at each word, and the starts of each text's distinct n-grams."""
    text_ids = tokens.segment_ids(words_per_text)
    if length == 0:
        return words_per_text[text_ids], text_ids[:0]
    starts, ngram_hashes = tokens.hash_ngrams(hashes, text_ids, range(length))
    keys = ngram_hashes + tokens.mix64(text_ids[starts].view(np.uint64))
    sort_indices = tokens.stable_argsort(keys)
    run_lengths = tokens.run_lengths(keys[sort_indices])
    counts = np.zeros(len(hashes), np.int64)
    counts[starts[sort_indices]] = np.repeat(run_lengths, run_lengths)
    return counts, np.sort(
        starts[sort_indices[tokens.sizes_to_offsets(run_lengths)[:-1]]]
    )


def _explode_ngrams(
    docs: DataFrame,
    length: int,
    partition: int,
    partitions: int,
    parts_to_count: list[str],
) -> DataFrame:
    """Return each `doc`'s distinct n-grams that fall in one hash partition, with one column per word hash.

    For each part in `parts_to_count`, `own_<part>` is that part's count within the document.
    """

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in tokens.iter_slices(batch["text"])
        ):
            words = tokens.split_normalized_words(batch["text"])
            hashes, text_ids = words.hashes(), tokens.segment_ids(words.per_text)
            part_lengths = {length - sum(_NGRAM_PARTS[part]) for part in parts_to_count}
            counts_by_length = {
                n: _count_ngrams_per_text(hashes, words.per_text, n)
                for n in part_lengths
            }
            starts = counts_by_length[length][1]
            starts = starts[
                (hashes[starts] + (hashes[starts + length - 1] >> 8)) % partitions
                == partition
            ]
            columns = {
                name: hashes[starts + position].view(np.int64)
                for position, name in enumerate(_word_columns(length))
            }
            for part in parts_to_count:
                trim_start, trim_end = _NGRAM_PARTS[part]
                columns[f"own_{part}"] = counts_by_length[
                    length - trim_start - trim_end
                ][0][starts + trim_start]
            yield pa.record_batch(
                {"doc": batch["doc"].take(text_ids[starts]), **columns}
            )

    column_names = [
        "doc",
        *_word_columns(length),
        *[f"own_{part}" for part in parts_to_count],
    ]
    texts = docs.select(document_key(), whole_text().alias("text"))
    return texts.mapInArrow(
        explode_batches, ", ".join(f"{name} bigint" for name in column_names)
    )


def _with_part_counts(
    counts: DataFrame, lower_order_counts: DataFrame, length: int
) -> DataFrame:
    """Add the counts of each n-gram's parts by joining with the (n-1)-gram table `lower_order_counts`."""
    contexts = lower_order_counts.selectExpr(
        "gram AS context_gram", "whole AS context"
    ).hint("merge")
    tails = lower_order_counts.selectExpr(
        "gram AS tail_gram", "whole AS tail", "context AS tail_context"
    ).hint("merge")
    join_keys = [
        xxhash64(*_word_columns(length, part)).alias(f"{part}_gram")
        for part in ("context", "tail")
    ]
    return (
        counts.select("gram", "whole", *join_keys)
        .join(contexts, "context_gram")
        .join(tails, "tail_gram")
    )


def count_ngrams(
    docs: DataFrame, order: int = 3, min_count: int = 1, partitions: int = 3
) -> NgramCounts:
    """Count the n-grams of up to `order` words that occur at least `min_count` times. N-grams never span documents.

    Words are lowercased and stripped of punctuation. Tables for n >= 2 are split into `partitions` hash partitions,
    which are counted, and later joined, sequentially. More partitions use less disk but require more passes over the
    texts; the results are the same.
    """

    def count_partition(length: int, partition: int, num_partitions: int) -> DataFrame:
        grouped = _explode_ngrams(
            docs, length, partition, num_partitions, ["whole"]
        ).groupBy(*_word_columns(length))
        return grouped.agg(F.sum("own_whole").alias("whole")).withColumn(
            "gram", xxhash64(*_word_columns(length))
        )

    unigram_counts = settle(count_partition(1, 0, 1), "word-counts")
    is_frequent = col("whole") >= min_count
    total_words = unigram_counts.agg(F.sum("whole")).first()[0] or 0
    tables = [
        (
            unigram_counts.filter(is_frequent).select(
                "gram", "whole", lit(total_words).cast("long").alias("context")
            ),
        )
    ]
    for length in range(2, order + 1):
        lower_order_counts = reduce(DataFrame.union, tables[-1])
        count_dfs = (
            count_partition(length, partition, partitions).filter(is_frequent)
            for partition in range(partitions)
        )
        joined_dfs = (
            _with_part_counts(df, lower_order_counts, length).select(
                "gram", *_NGRAM_PARTS
            )
            for df in count_dfs
        )
        tables.append(tuple(settle(df, "ngram-counts") for df in joined_dfs))
    return NgramCounts(tuple(tables), total_words)


def _log_score_contribution(
    length: int, total_words: int, backoff: float, leave_out: bool
) -> tuple[Column, Column]:
    """Return whether a joined n-gram is known to the model, and its contribution to its last word's log score."""
    counts = {part: col(part) for part in _part_names(length)} | (
        {"context": lit(total_words)} if length == 1 else {}
    )
    if leave_out:
        counts = {part: count - col(f"own_{part}") for part, count in counts.items()}
    is_known = ifnull(counts["whole"] > 0, lit(False))
    if length == 1:
        occurrences = when(is_known, counts["whole"]).otherwise(backoff)
        return is_known, log10(occurrences / greatest(counts["context"], lit(1)))
    ratio = (
        counts["whole"] / counts["context"] / counts["tail"] * counts["tail_context"]
    )
    return is_known, when(is_known, log10(ratio)).otherwise(math.log10(backoff))


def _partial_scores(
    docs: DataFrame, model: NgramCounts, backoff: float, leave_out: bool
) -> Iterator[DataFrame]:
    """Yield partial metric sums per `doc`, one DataFrame for each partition of each count table."""
    for length, partitions in enumerate(model.tables, start=1):
        (is_known, contribution), occurrences = _log_score_contribution(
            length, model.total_words, backoff, leave_out
        ), col("own_whole")
        metrics = {
            "n_words": occurrences * int(length == 1),
            "log10_score": occurrences * contribution,
            "n_full_matches": occurrences
            * is_known.cast("long")
            * int(length == len(model.tables)),
            "n_unknown": occurrences * (~is_known).cast("long") * int(length == 1),
        }
        for partition, table in enumerate(partitions):
            ngrams = _explode_ngrams(
                docs,
                length,
                partition,
                len(partitions),
                _part_names(length) if leave_out else ["whole"],
            )
            # Only the unigram table can stay small enough to broadcast as the corpus grows. In a sort-merge join,
            # Spark splits the partitions skewed by frequent n-grams.
            counts = (
                with_vocabulary_join_hint(table) if length == 1 else table.hint("merge")
            )
            joined = ngrams.withColumn("gram", xxhash64(*_word_columns(length))).join(
                counts, "gram", "left"
            )
            partial_sums = joined.groupBy("doc").agg(
                *[F.sum(value).alias(name) for name, value in metrics.items()]
            )
            yield settle(partial_sums, "sums")


def score_documents(
    docs: DataFrame, model: NgramCounts, backoff: float = 0.4, leave_out: bool = False
) -> DataFrame:
    """Score the full text of each document.

    A word's score is count(n-gram) / count(context) for the longest known n-gram ending at that word, multiplied by
    `backoff` for each context word dropped. An unknown word counts as `backoff` occurrences. Use `leave_out` for
    leave-one-out scoring of training documents: each document's own n-grams are first subtracted from the counts.

    Returns one row per input row, with only `doc_id`, `n_words`, `log10_score` (summed over words), `n_full_matches`
    (words that end a known highest-order n-gram), `n_unknown` and `perplexity`. Texts that are null or have no words
    get zeros and a null perplexity. Duplicate rows count as separate documents, and null ids are preserved. Other
    columns are ignored, and empty input gives empty output.
    """
    return with_perplexity(
        aggregate_scores(
            docs,
            reduce(DataFrame.union, _partial_scores(docs, model, backoff, leave_out)),
        )
    )


def aggregate_scores(docs: DataFrame, partial_sums: DataFrame) -> DataFrame:
    """Return each row's `doc_id` with the totals of `partial_sums` for its `document_key`, defaulting to zero."""
    doc_keys = materialize(
        docs.select(col("doc_id").cast("long"), document_key()), "scored-rows"
    )
    copy_counts = doc_keys.groupBy("doc").agg(F.count("*").alias("copies"))
    # Duplicate rows were summed under one key, so divide each total by the number of copies.
    agg_exprs = [
        expr(
            f"ifnull(sum({name}) {'/' if dtype == 'double' else 'div'} sum(copies), 0) AS {name}"
        )
        for name, dtype in partial_sums.drop("doc").dtypes
    ]
    doc_scores = (
        partial_sums.unionByName(copy_counts, allowMissingColumns=True)
        .groupBy("doc")
        .agg(*agg_exprs)
    )
    return doc_keys.join(settle(doc_scores, "scores"), "doc").drop("doc")


def with_perplexity(scores: DataFrame) -> DataFrame:
    """Add the per-word `perplexity`, which is null for documents with no words."""
    return scores.withColumn(
        "perplexity", F.pow(10.0, try_divide(-col("log10_score"), "n_words"))
    )

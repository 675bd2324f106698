"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    count_distinct,
    expr,
    flatten,
    ifnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from waitlens.llm import tokens
from waitlens.llm.documents import (
    row_key,
    prefix_input_columns,
    restore_input_columns,
    whole_text,
)
from waitlens.llm.placeholders import Templates, canonicalise
from waitlens.reports import log
from waitlens.scratch import materialize

# The Bloom filter drops most corpus windows before the join. Its size is fixed (16 MB) regardless of the benchmark.
_BLOOM_FILTER_BITS = 1 << 27
_WINDOW_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: bigint>, n_words bigint, at bigint, length bigint, window bigint,"
    " slots array<bigint>, literals array<bigint>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of `window` words must cover `enough_share` of the item's words, or distinctive windows must
    cover `enough_words` words. A window is distinctive if it occurs in at most `max_items` distinct items, so an
    instruction prefix shared by every item is not evidence on its own.

    An item shorter than `window` words is a single window. Below `min_template_words` it must match verbatim. Below
    `min_words`, where chance matches are likely, it must match the document's entire text.

    A template match must reach `min_consistency`: the number of distinct slot values in the item divided by the
    number of distinct substitutions. The ratio is 1 if values that are equal in the item are also equal in the
    document. It also needs `min_literals` matching non-placeholder words; otherwise any two numeric tables would
    match. Both thresholds apply jointly to all windows that match at the same offset.
    """

    window: int = 8
    min_words: int = 4
    min_template_words: int = 5
    enough_words: int = 13
    enough_share: float = 0.8
    max_items: int = 5
    min_consistency: float = 0.8
    min_literals: int = 3


def _hash_template_windows(
    templates: Templates, text_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each template window.

    A placeholder-only window would join with every position in every numeric table. To avoid that, it is hashed
    with the nearest literal word in the same text and the distance to that word, once for each side.
    """
    starts, hashes = tokens.hash_ngrams(templates.canonical(), text_ids, range(length))
    literal_indices = np.flatnonzero(templates.types == 0)
    n_literals_before = tokens.sizes_to_offsets(templates.types == 0)
    placeholder_only = n_literals_before[starts] == n_literals_before[starts + length]
    all_starts = [starts[~placeholder_only]]
    all_hashes = [hashes[~placeholder_only]]
    starts = starts[placeholder_only]
    hashes = hashes[placeholder_only]
    for nearest in (n_literals_before[starts] - 1, n_literals_before[starts]):
        anchored = np.flatnonzero((nearest >= 0) & (nearest < len(literal_indices)))
        anchored = anchored[
            text_ids[literal_indices[nearest[anchored]]] == text_ids[starts[anchored]]
        ]
        anchors = literal_indices[nearest[anchored]]
        distances = (anchors - starts[anchored]).view(np.uint64)
        all_starts.append(starts[anchored])
        all_hashes.append(
            hashes[anchored] + tokens.mix64(templates.values[anchors] + distances)
        )
    return np.concatenate(all_starts), np.concatenate(all_hashes)


def _extract_batch_windows(
    batch: pa.RecordBatch,
    lengths: Sequence[int],
    rule: LeakRule,
    bloom_filter: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the verbatim and template windows of a batch of texts, with placeholder values in `slots`.

    `literals` holds the positions in the text of the window's words that are not numbers, names or units.
    """
    templates = canonicalise(batch["text"])
    text_ids = tokens.segment_ids(templates.per_text)
    text_offsets = tokens.sizes_to_offsets(templates.per_text)
    for verbatim in (True, False):
        for length in lengths:
            if verbatim:
                starts, hashes = tokens.hash_ngrams(
                    templates.values, text_ids, range(length)
                )
            elif length >= rule.min_template_words:
                starts, hashes = _hash_template_windows(templates, text_ids, length)
            else:
                continue
            if length < rule.min_words:
                is_whole_text = templates.per_text[text_ids[starts]] == length
                starts = starts[is_whole_text]
                hashes = hashes[is_whole_text]
            if bloom_filter is not None:
                bit_indices = hashes & (_BLOOM_FILTER_BITS - 1)
                candidates = np.flatnonzero(
                    bloom_filter[(bit_indices >> 6).view(np.int64)]
                    >> (bit_indices & 63)
                    & 1
                )
                starts = starts[candidates]
                hashes = hashes[candidates]
            word_indices = starts[:, None] + np.arange(length)
            is_literal = templates.types[word_indices] == 0
            is_slot = np.zeros(word_indices.shape, bool) if verbatim else ~is_literal
            n_slots = is_slot.sum(axis=1)
            window_text_ids = text_ids[starts]
            columns = {
                "key": batch["key"].take(window_text_ids),
                "n_words": templates.per_text[window_text_ids],
                "at": starts - text_offsets[window_text_ids],
                "length": np.full(len(starts), length),
                "window": hashes.view(np.int64),
                "slots": tokens.to_list_array(
                    templates.values[word_indices[is_slot]], n_slots
                ),
                "literals": tokens.to_list_array(
                    (word_indices - text_offsets[window_text_ids, None])[is_literal],
                    is_literal.sum(axis=1),
                ),
            }
            # Skip template windows with no slots, since they duplicate the verbatim windows.
            yield pa.record_batch(columns).filter(verbatim | (n_slots > 0))


def _extract_windows(
    docs: DataFrame,
    lengths: Sequence[int],
    rule: LeakRule,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in tokens.iter_slices(batch["text"]):
                yield from _extract_batch_windows(
                    batch[row_slice], lengths, rule, bloom_filter and bloom_filter.value
                )

    return docs.select(row_key().alias("key"), whole_text().alias("text")).mapInArrow(
        extract_partition, _WINDOW_SCHEMA
    )


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(col("item_id").alias("doc_id"), "text").distinct()


def _item_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the benchmark items' windows, flagged as `distinctive` and as alignment seeds (`starts`).

    Every distinctive window is a seed. So are each item's rarest verbatim window and rarest template window, so a
    full copy of an item is still detected when it has no distinctive windows.
    """
    windows = _extract_windows(
        _distinct_items(benchmark), range(1, rule.window + 1), rule
    )
    windows = windows.filter(
        col("length") == least("n_words", lit(rule.window))
    ).selectExpr(
        "window",
        "length",
        "key AS item",
        "n_words AS item_words",
        "at AS item_at",
        "slots AS item_slots",
        "literals",
    )
    windows = materialize(windows, "item-windows")
    with_counts = windows.join(
        windows.groupBy("window").agg(
            count_distinct("item.text_hash").alias("holders")
        ),
        "window",
    )
    # Break ties between equally frequent templates by preferring the position where the item's values are rarest.
    with_counts = with_counts.withColumn(
        "holders_of_values",
        F.min("holders").over(Window.partitionBy("item", "item_at")),
    )

    def is_rarest(priority_expr: str) -> Column:
        sort_keys = [
            expr(priority_expr).desc(),
            "holders",
            "holders_of_values",
            "item_at",
            "window",
        ]
        return row_number().over(Window.partitionBy("item").orderBy(*sort_keys)) == 1

    is_distinctive = col("holders") <= rule.max_items
    is_seed = (
        is_distinctive
        | is_rarest("size(item_slots) = 0")
        | is_rarest("size(item_slots) + size(literals) = length")
    )
    return with_counts.withColumns(
        {"distinctive": is_distinctive, "starts": is_seed}
    ).drop("holders", "holders_of_values")


def audit_benchmark(benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Return each item's `item_id`, `n_words` and the match mode (`search`) that `find_leaks` can detect it with.

    The mode is `in_part` for most items, `nearly_whole` for items with no distinctive windows, `verbatim` or
    `whole_text` for short items (see `LeakRule`), and `never` for items with no words.
    """
    windows_by_item = _item_windows(benchmark, rule).groupBy(col("item").alias("key"))
    item_stats = windows_by_item.agg(
        F.max("item_words").alias("n_words"),
        bool_or("distinctive").alias("distinctive"),
    )
    n_words = zeroifnull("n_words")
    match_mode = (
        when(n_words == 0, "never")
        .when(n_words < rule.min_words, "whole_text")
        .when(n_words < rule.min_template_words, "verbatim")
        .when(col("distinctive"), "in_part")
        .otherwise("nearly_whole")
    )
    items = (
        _distinct_items(benchmark)
        .select(row_key().alias("key"))
        .join(item_stats, "key", "left")
    )
    return items.select(
        col("key.doc_id").alias("item_id"),
        n_words.alias("n_words"),
        match_mode.alias("search"),
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark windows. It has false positives but no false negatives."""
    bit_indices = item_windows.select(
        pmod("window", _BLOOM_FILTER_BITS).cast("int").alias("bit")
    )
    bitset_words = (
        bit_indices.groupBy(expr("bit >> 6 AS word"))
        .agg(expr("bit_or(1L << (bit & 63)) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def find_window_matches(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return matching document and item windows at the offsets where a seed window (`starts`) matches.

    Non-seed windows are joined only at those offsets, so a window shared by many items and many documents does not
    produce a row for every document-item pair.
    """
    item_windows = materialize(_item_windows(benchmark, rule), "benchmark-windows")
    item_counts = dict(
        item_windows.groupBy("length").agg(count_distinct("item")).collect()
    )
    if n_short_items := sum(
        count for length, count in item_counts.items() if length < rule.min_words
    ):
        log.warning(
            "%d benchmark items are so short that only a whole text can match; see audit_benchmark",
            n_short_items,
        )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )
    doc_windows = materialize(
        _extract_windows(docs, sorted(item_counts), rule, bloom_filter).drop(
            "literals"
        ),
        "corpus-windows",
    )
    seed_matches = doc_windows.join(item_windows.filter("starts"), ["window", "length"])
    offsets = seed_matches.selectExpr("key", "item", "at - item_at AS shift").distinct()
    candidates = (
        offsets.join(item_windows.filter("NOT starts"), "item")
        .withColumn("at", expr("shift + item_at"))
        .drop("shift")
    )
    return seed_matches.unionByName(
        candidates.join(doc_windows, ["key", "at", "window", "length"])
    )


def _collect_distinct_elements(array_col: Column | str) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return array_distinct(flatten(collect_list(array_col)))


def _merge_matches_by_offset(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Group window matches by document, item and offset, and collect the item word positions they cover."""
    word_positions = sequence("item_at", col("item_at") + col("length") - 1)
    substitutions = zip_with("item_slots", "slots", lambda old, new: xxhash64(old, new))
    alignments = matches.groupBy(
        "key", "item", "item_words", (col("at") - col("item_at")).alias("shift")
    ).agg(
        _collect_distinct_elements(word_positions).alias("covered"),
        _collect_distinct_elements(when(size("slots") == 0, word_positions)).alias(
            "verbatim"
        ),
        _collect_distinct_elements(when(col("distinctive"), word_positions)).alias(
            "evidence"
        ),
        try_divide(
            size(_collect_distinct_elements("item_slots")),
            size(_collect_distinct_elements(substitutions)),
        ).alias("consistency"),
        size(_collect_distinct_elements("literals")).alias("n_literals"),
    )
    is_weak_match = (col("n_literals") < rule.min_literals) | (
        col("consistency") < rule.min_consistency
    )
    covered = when(is_weak_match, col("verbatim")).otherwise(col("covered"))
    return alignments.withColumn("covered", covered).filter(size("covered") > 0)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row for each document and each item of `benchmark` (`item_id`, `text`) that it contains.

    Verbatim matching ignores case and punctuation. The output columns are the document's `key` (see `row_key`) and
    `doc_id`, the `item_id`, the item's `matched_words` count and `coverage` fraction, whether it was
    `reparameterised`, and the `first_word` and `last_word` positions of the matches in the document.

    Duplicate documents and items count once. Null ids are preserved; empty and null texts match nothing.
    Texts are never truncated, and the result is empty if either input is empty.
    """
    grouped = _merge_matches_by_offset(
        find_window_matches(docs, benchmark, rule), rule
    ).groupBy("key", "item", "item_words")
    matches = grouped.agg(
        size(_collect_distinct_elements("covered")).cast("long").alias("matched_words"),
        size(_collect_distinct_elements("verbatim")).alias("verbatim_words"),
        size(_collect_distinct_elements(array_intersect("evidence", "covered"))).alias(
            "distinctive_words"
        ),
        F.min(col("shift") + array_min("covered")).alias("first_word"),
        F.max(col("shift") + array_max("covered")).alias("last_word"),
    ).withColumn("coverage", expr("matched_words / item_words"))
    meets_threshold = (col("distinctive_words") >= rule.enough_words) | (
        col("coverage") >= rule.enough_share
    )
    leaks = matches.filter(meets_threshold).selectExpr(
        "key",
        "key.doc_id AS doc_id",
        "item.doc_id AS item_id",
        "matched_words",
        "coverage",
        "matched_words > verbatim_words AS reparameterised",
        "first_word",
        "last_word",
    )
    return materialize(leaks, "leaks")


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a `contaminated` flag, the leaked item count `n_items`, and details of the longest leak from `find_leaks`.

    The details are `item_id`, `matched_words` and `reparameterised`, which are null, 0 and false for a clean document.
    Ties go to the lowest item id. Duplicate rows get the same result, while rows that only share an id are evaluated
    separately. Input columns named like the output columns are overwritten, and empty input gives empty output.
    """
    ranked_leak = struct(
        -col("matched_words"), "item_id", "matched_words", "reparameterised"
    )
    leak_summary = materialize(
        leaks.groupBy("key").agg(
            F.count("*").alias("n_items"), F.min(ranked_leak).alias("longest")
        ),
        "leaking",
    )
    output_columns = {
        "contaminated": col("longest").isNotNull(),
        "n_items": zeroifnull("n_items"),
        "item_id": col("longest.item_id"),
        "matched_words": zeroifnull("longest.matched_words"),
        "reparameterised": ifnull("longest.reparameterised", lit(False)),
    }
    return restore_input_columns(
        prefix_input_columns(docs, key=row_key())
        .join(leak_summary, "key", "left")
        .withColumns(output_columns),
        *output_columns,
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, that have no match in `leaks` (the output of `find_leaks`).

    Empty and null texts are kept. Duplicate rows are kept or dropped together, and rows with a null or reused id are
    evaluated on their own text. Other columns pass through regardless of name, and empty input gives empty output.
    """
    return restore_input_columns(
        prefix_input_columns(docs, key=row_key()).join(
            leaks.select("key"), "key", "left_anti"
        )
    )

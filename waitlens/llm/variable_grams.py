"""Find all word pairs at edit distance 1 using a variable-length gram index (Li, Wang and Yang, 2007).

1. The *dictionary* holds the grams that are frequent in the vocabulary. The gram at each position of a word is
   extended while it is in the dictionary, so common letters produce long grams and rare letters produce short ones.
2. A gram depends only on the letters it covers, so an edit affects only the grams covering its position. A word's
   *bound* is the maximum number of grams covering any one position.
3. The inverted index has one posting list per word length, position and gram. No edit affects two non-overlapping
   grams, so each word probes only the lists of its rarest such pair. A candidate pair is kept if, for both words, the
   number of grams missing from the other word is within the bound.
4. Candidate pairs are verified by computing their edit distance.

The dictionary affects only performance, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    inline,
    least,
    levenshtein,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from waitlens.schemas import INT, LONG, schema
from waitlens.scratch import materialize

_LOOKUP_SCHEMA = schema(lists=ArrayType(LONG), grams=LONG, bound=INT)
_ENTRY_SCHEMA = schema(filed=_LOOKUP_SCHEMA, searches=ArrayType(_LOOKUP_SCHEMA))


@dataclass(frozen=True)
class GramIndexConfig:
    """Gram index settings. A gram is extended while it occurs more than `frequency` times, up to `longest` letters.

    The frequency threshold is doubled until the broadcast dictionary has at most `dictionary_size` grams. A posting
    list with more than `crowd` words and more than `crowd` lookups is treated as skewed and joined in slots
    (sub-buckets), without losing any pairs.
    """

    longest: int = 8
    frequency: int = 64
    dictionary_size: int = 1 << 18
    crowd: int = 512


def build_gram_dictionary(
    words: DataFrame, config: GramIndexConfig = GramIndexConfig()
) -> dict[str, int]:
    """Return the count of each frequent gram in the `word` column. Every substring of such a gram is also frequent."""
    window = regexp_extract_all("word", lit(f"(?s)(?=(.{{1,{config.longest}}}))."), 1)
    windows = words.select(explode(window).alias("window"))
    with_sizes = windows.withColumn(
        "size", explode(sequence(lit(1), F.length("window")))
    )
    counts = (
        with_sizes.groupBy(F.left("window", "size").alias("gram"))
        .count()
        .where(col("count") > config.frequency)
    )
    frequent = materialize(
        counts.withColumn("level", floor(log2(col("count") / config.frequency))),
        "frequent-grams",
    )
    level_counts = sorted(frequent.groupBy("level").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in level_counts)
    selected_levels = [
        level
        for (level, _), size in zip(level_counts, cumulative_sizes)
        if size <= config.dictionary_size
    ]
    selected_grams = frequent.where(col("level").isin(selected_levels)).toArrow()
    return dict(
        zip(selected_grams["gram"].to_pylist(), selected_grams["count"].to_pylist())
    )


def decompose(word: str, dictionary: Mapping[str, int], max_length: int) -> list[str]:
    """Return the shortest infrequent gram at each position, truncated at `max_length` or the end of the word."""
    grams = []
    for start in range(len(word)):
        stop = start + 1
        limit = min(start + max_length, len(word))
        while stop < limit and word[start:stop] in dictionary:
            stop += 1
        grams.append(word[start:stop])
    return grams


def max_affected_grams(grams: list[str]) -> int:
    """Return the maximum number of a word's `grams` that a single edit can affect."""
    coverage_deltas = [1] * len(grams) + [0]
    for start, gram in enumerate(grams):
        coverage_deltas[start + len(gram)] -= 1
    return max(accumulate(coverage_deltas))


def _find_rarest_disjoint_grams(
    grams: list[str], dictionary: Mapping[str, int]
) -> tuple[int, int]:
    """Return the positions of the two non-overlapping grams with the lowest combined frequency."""
    costs = [(dictionary.get(gram, 0), start) for start, gram in enumerate(grams)]
    suffix_min = list(accumulate(reversed(costs), min))[::-1]
    pairs = [
        (cost, suffix_min[stop])
        for cost, gram in zip(costs, grams)
        if (stop := cost[1] + len(gram)) < len(grams)
    ]
    left, right = min(pairs, key=lambda pair: pair[0][0] + pair[1][0])
    return left[1], right[1]


def _build_index_entry(
    word: str, dictionary: Mapping[str, int], max_length: int
) -> dict:
    """Return the posting lists that a word is indexed in (`filed`) and the ones it probes (`searches`).

    There is one search for words of the same length and one for words one letter shorter. `filed` and each search
    also include the word's `bound` and a 63-bit signature of its `grams`.
    """

    def make_list_key(length: int, start: int, gram_hash: int) -> int:
        return (length << 48 ^ start << 32 ^ gram_hash) % (1 << 63)

    entry = {"searches": []}
    for length in (len(word), len(word) - 1):
        # Cap grams at half the word length so that two non-overlapping grams always exist.
        grams = decompose(word, dictionary, min(max_length, (length + 1) // 2))
        hashes, (left, right) = [
            crc32(gram.encode()) for gram in grams
        ], _find_rarest_disjoint_grams(grams, dictionary)
        signature = {
            "grams": sum({1 << gram_hash % 63 for gram_hash in hashes}),
            "bound": max_affected_grams(grams),
        }
        # Edits after the left gram leave it intact. All others leave the right gram intact, shifted left by a deletion.
        probe_keys = [
            make_list_key(length, left, hashes[left]),
            make_list_key(length, right + length - len(word), hashes[right]),
        ]
        entry["searches"].append({"lists": probe_keys, **signature})
        if length == len(word):
            entry["filed"] = {
                "lists": [
                    make_list_key(length, *start_and_hash)
                    for start_and_hash in enumerate(hashes)
                ],
                **signature,
            }
    return entry


def _build_index_entries(words: DataFrame, config: GramIndexConfig) -> DataFrame:
    broadcast_dict = words.sparkSession.sparkContext.broadcast(
        build_gram_dictionary(words, config)
    )
    max_length = config.longest
    entry_type = to_arrow_type(_ENTRY_SCHEMA)

    def build_entries(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_index_entry(word, broadcast_dict.value, max_length)
                for word in batch.to_pylist()
            ],
            entry_type,
        )

    # The vocabulary is small in bytes but expensive to process, so repartition it across all tasks.
    entries = words.repartition("word").select(
        "word", arrow_udf(build_entries, _ENTRY_SCHEMA)("word").alias("entry")
    )
    return materialize(entries, "gram-index").select("word", "entry.*")


def _assign_slots(postings: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Keep the `postings` that belong to `posting_lists` and add a `slot` join key, which is 0 for unskewed lists.

    In a skewed (`crowded`) list, a word gets one slot for itself and one for each single-letter deletion. Words at
    edit distance 1 always share a slot.
    """
    deletion_hashes = expr(
        "transform(sequence(1, length(word) + 1), at -> hash(overlay(word, '', at, 1)))"
    )
    slots = when(col("crowded"), array_distinct(deletion_hashes)).otherwise(
        array(lit(0))
    )
    return (
        postings.join(posting_lists.hint("merge"), "list")
        .withColumn("slot", explode(slots))
        .drop("crowded")
    )


def find_candidate_pairs(
    words: DataFrame, config: GramIndexConfig = GramIndexConfig()
) -> DataFrame:
    """Return unverified (`word`, `other`) candidate pairs from joining the posting lists, possibly with duplicates."""
    entries = _build_index_entries(words, config)

    def explode_lists(lookups: DataFrame) -> DataFrame:
        return lookups.select(explode("lists").alias("list"), "word", "grams", "bound")

    postings = explode_lists(entries.select("word", "filed.*"))
    probes = explode_lists(entries.select("word", inline("searches")))
    list_usage = postings.selectExpr("list", "1 AS filed", "0 AS sought").union(
        probes.selectExpr("list", "0", "1")
    )
    posting_lists = (
        list_usage.groupBy("list")
        .agg(least(F.sum("filed"), F.sum("sought")).alias("size"))
        .where("size > 0")
    )
    posting_lists = materialize(
        posting_lists.select("list", (col("size") > config.crowd).alias("crowded")),
        "gram-lists",
    )
    indexed = _assign_slots(postings, posting_lists).withColumnsRenamed(
        {"word": "other", "grams": "its_grams", "bound": "its_bound"}
    )
    candidates = _assign_slots(probes, posting_lists).join(
        indexed.hint("merge"), ["list", "slot"]
    )
    return candidates.where(
        "bit_count(grams & ~its_grams) <= bound AND bit_count(its_grams & ~grams) <= its_bound"
    ).where("other < word OR length(other) < length(word)")


def find_single_edit_pairs(
    words: DataFrame, config: GramIndexConfig = GramIndexConfig()
) -> DataFrame:
    """Return the distinct (`word`, `other`) pairs that differ by one inserted, deleted or substituted code point.

    Values in the `word` column must be distinct and at least two code points long.
    """
    verified = find_candidate_pairs(words, config).where(
        levenshtein("word", "other", 1) == 1
    )
    return verified.selectExpr(
        "least(word, other) AS word", "greatest(word, other) AS other"
    ).distinct()

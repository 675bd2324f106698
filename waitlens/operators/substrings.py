"""Substring lookups that use an n-gram index to avoid the nested-loop join Spark would otherwise run."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    contains,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from waitlens.scratch import materialize

MAX_ENTRIES = 50_000
GRAM_LENGTH = 3
# Keep the literal index's load factor low so that hash collisions with a text's n-grams are rare.
_SLOTS_PER_ENTRY = 8


def _ngrams_sql(col_name: str, length_sql: str) -> str:
    """Return SQL for the distinct n-grams of `col_name`, where n is given by `length_sql`."""
    starts = f"sequence(1, greatest(length({col_name}) - {length_sql} + 1, 1))"
    return f"array_distinct(transform({starts}, start -> substring({col_name}, start, {length_sql})))"


def find_pattern_candidates(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair each distinct `text` with every `pattern` whose rarest n-gram it contains: a superset of the true matches.

    Each pattern is indexed by its n-gram that occurs in the fewest texts; a short pattern is its own n-gram. This
    keeps patterns with a common prefix, such as a sponsor's name, from all joining to the same texts.
    """
    all_ngrams_sql = ", ".join(
        _ngrams_sql("text", str(length)) for length in range(GRAM_LENGTH + 1)
    )
    distinct_texts = texts.select("text").dropna().distinct()
    text_ngrams = distinct_texts.selectExpr(
        "text", f"explode(array_distinct(concat({all_ngrams_sql}))) AS gram"
    )
    pattern_ngrams_sql = _ngrams_sql(
        "pattern", f"least(length(pattern), {GRAM_LENGTH})"
    )
    pattern_ngrams = (
        patterns.select("pattern")
        .dropna()
        .selectExpr("pattern", f"explode({pattern_ngrams_sql}) AS gram")
    )
    ngram_counts = pattern_ngrams.join(
        text_ngrams.groupBy("gram").count(), "gram", "left"
    )
    rarest_ngrams = ngram_counts.groupBy("pattern").agg(
        expr("min(struct(ifnull(count, 0), gram)).gram AS gram")
    )
    return text_ngrams.join(materialize(rarest_ngrams, "pattern-index"), "gram").drop(
        "gram"
    )


def find_contained_patterns(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return distinct pairs of a `text` and a `pattern` that is a substring of it. Neither input has a size limit."""
    return find_pattern_candidates(texts, patterns).filter(contains("text", "pattern"))


def find_rarest_grams(patterns: Iterable[str]) -> dict[str, str]:
    """Map each pattern to its n-gram that occurs in the fewest patterns. A short pattern is its own n-gram."""
    ngrams_by_pattern = {
        pattern: {
            pattern[start : start + GRAM_LENGTH]
            for start in range(max(len(pattern) - GRAM_LENGTH, 0) + 1)
        }
        for pattern in patterns
    }
    counts = Counter(ngram for ngrams in ngrams_by_pattern.values() for ngram in ngrams)
    return {
        pattern: min(ngrams, key=lambda ngram: (counts[ngram], ngram))
        for pattern, ngrams in ngrams_by_pattern.items()
    }


def _build_literal_index(entries: DataFrame) -> tuple[Column, set[int]]:
    """Return an array of distinct entries bucketed by the CRC-32 of their rarest n-gram, and those n-grams' lengths."""
    rows = (
        entries.select(to_json(struct("*")), "pattern").limit(MAX_ENTRIES + 1).collect()
    )
    if len(rows) > MAX_ENTRIES:
        raise ValueError(f"a substring lookup takes at most {MAX_ENTRIES} entries")
    pattern_by_entry = {
        entry: pattern for entry, pattern in rows if pattern is not None
    }
    rarest_ngrams = find_rarest_grams(pattern_by_entry.values())
    slots = [[] for _ in range(_SLOTS_PER_ENTRY * len(pattern_by_entry) + 1)]
    for entry, pattern in pattern_by_entry.items():
        slots[crc32(rarest_ngrams[pattern].encode()) % len(slots)].append(entry)
    index_json = "[" + ",".join(f"[{','.join(slot)}]" for slot in slots) + "]"
    return from_json(lit(index_json), ArrayType(ArrayType(entries.schema))), set(
        map(len, rarest_ngrams.values())
    )


def _lookup_candidate_entries(
    text: Column, index: Column, ngram_lengths: set[int]
) -> Column:
    """Return the distinct entries in the index slots that the text's n-grams hash to."""

    def hash_ngrams(length: int) -> Column:
        starts = sequence(lit(1), greatest(F.length(text) - length + 1, lit(1)))
        return transform(
            starts, lambda start: F.crc32(substring(text, start, length)) % size(index)
        )

    slots = array_distinct(
        concat(*map(hash_ngrams, sorted(ngram_lengths) or [GRAM_LENGTH]))
    )
    return flatten(transform(slots, lambda slot: get(index, slot.cast("int"))))


def with_contained_entries(
    df: DataFrame, text: Column, entries: DataFrame, into: str
) -> DataFrame:
    """Add the column `into`: the rows of `entries` whose `pattern` is a substring of `text`.

    The result is an array of structs sorted by the columns of `entries`, so putting a rank column first
    puts the best match first. It is empty if nothing matches or the text is null.

    `entries`, a manually maintained list, is collected into a literal n-gram hash index, so each text is compared only
    with the few entries whose rarest n-gram it may contain. This avoids a shuffle, supports streaming, and lets a filter
    on the result prune files from the scan. Raises `ValueError` if there are more than `MAX_ENTRIES` entries.
    """
    index, ngram_lengths = _build_literal_index(entries)

    def find_matches(value: Column) -> Column:
        candidates = _lookup_candidate_entries(
            coalesce(value, lit("")), index, ngram_lengths
        )
        return sort_array(
            F.filter(candidates, lambda entry: contains(value, entry["pattern"]))
        )

    # Passing the text as a lambda argument evaluates it once per row instead of once per entry.
    return df.withColumn(into, transform(array(text), find_matches)[0])

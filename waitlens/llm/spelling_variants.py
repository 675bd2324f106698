"""Group rare spelling variants under much more frequent words at edit distance 1."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    ifnull,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
    zeroifnull,
)

from waitlens.llm.documents import whole_text
from waitlens.llm.variable_grams import GramIndexConfig, find_single_edit_pairs
from waitlens.operators.graphs import resolve_chains
from waitlens.scratch import materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
# Shorter words at edit distance 1 are usually different words rather than spelling variants.
MIN_LENGTH = 7


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` matches of `letter_pattern`.

    Only A to Z are lowercased. Texts are not truncated, and null or empty texts produce no rows. Duplicate rows
    produce duplicate occurrences, and null ids are preserved. Other columns are ignored.
    """
    matches = regexp_extract_all(
        whole_text(), lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # Making the length filter depend on the count prevents predicate pushdown, so it runs once per distinct word.
    return word_counts.filter(when(col("n") >= min_count, length("word")) >= min_length)


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    ratio: int = 10,
    index: GramIndexConfig = GramIndexConfig(),
) -> DataFrame:
    """Map each word returned by `count_words` to its likely canonical spelling.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. The result has one row per
    word, with `word`, `n` and:

    - `n_near`: the number of neighbours;
    - `form` and `form_n`: the most frequent neighbour and its count, with ties broken by code point order. Both are
      null unless that neighbour is at least `ratio` times as frequent as the word;
    - `root`: the result of following `form` transitively, or the word itself if `form` is null.

    Only the `word` column is read, and nulls are ignored. Word length is unbounded. Empty input gives an empty result.
    """
    if min_length < 2 or ratio <= 1:
        raise ValueError("min_length must be at least 2, and ratio above 1")
    word_counts = materialize(count_words(occurrences, min_length, min_count), "words")
    pairs = find_single_edit_pairs(word_counts, index).selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    )
    neighbours = materialize(pairs, "near-words").join(
        word_counts.toDF("other", "other_n"), "other"
    )
    best = F.min(struct(-col("other_n"), "other", "other_n"))
    ranked = word_counts.join(
        neighbours.groupBy("word").agg(count("*").alias("n_near"), best.alias("best")),
        "word",
        "left",
    )
    form = when(col("best.other_n") >= ratio * col("n"), col("best"))
    columns = {
        "n_near": zeroifnull("n_near"),
        "form": form["other"],
        "form_n": form["other_n"],
    }
    with_forms = materialize(ranked.withColumns(columns).drop("best"), "word-forms")
    roots = resolve_chains(
        with_forms.filter("form IS NOT NULL").selectExpr(
            "word AS source", "form AS target"
        )
    )
    with_roots = with_forms.join(
        roots.selectExpr("source AS word", "target"), "word", "left"
    )
    return with_roots.select(
        "word", "form", ifnull("target", "word").alias("root"), "n", "n_near", "form_n"
    )

"""Rule-based quality filters that compare character and common-word distributions with per-language profiles."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    btrim,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    grouping,
    ifnull,
    least,
    lit,
    log2,
    median,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from waitlens.llm.documents import (
    prefix_input_columns,
    restore_input_columns,
    whole_text,
    split_words,
)
from waitlens.operators.frames import compute_once
from waitlens.scratch import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Most common words are at most this long. Longer words are first aggregated into this many hash buckets per language.
_SHORT_WORD_LENGTH = 4
_LONG_WORD_BUCKETS = 4096

# Character classes are ordered as: lower-case or caseless letters, whitespace, these rare classes, then a catch-all.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_RARE_CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:]", r"[!?]", _SYMBOL_PATTERN)
_CONTROL_WHITESPACE_PATTERN = r"[\t\n\x0B\f\r]"
_PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{M}]+"
# A cheap first pass strips most of the text: Java uses a lookup table for listed Latin-1 characters, but not for ranges.
_LATIN_LETTERS_AND_SPACES = (
    f"[{''.join(filter(str.islower, map(chr, range(256))))}{string.whitespace}]+"
)
_CLASS_COUNT = len(_RARE_CLASSES) + 3


@dataclass(frozen=True)
class ReferenceProfiles:
    """Reference distributions of character classes and common words.

    `languages` has one row per language: `lang`, `usual_classes` (class proportions), `common_words`, and
    `usual_words` (their counts, then the count of all other words). `pooled_classes` covers all languages.
    """

    languages: DataFrame
    pooled_classes: list[int]


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum Jensen-Shannon distances, and the minimum text lengths at which they are reliable enough to apply."""

    class_distance: float = 0.22
    word_distance: float = 0.2
    min_chars: int = 250
    min_words: int = 40


def _with_class_counts(df: DataFrame) -> DataFrame:
    """Add `word_chars`, `marks` (all but plain letters and whitespace) and the `classes` counts, based on `text`."""
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    df = compute_once(
        df,
        word_chars=F.length("text")
        - n_spaces
        - regexp_count("text", lit(_CONTROL_WHITESPACE_PATTERN)),
        marks=regexp_replace(
            regexp_replace("text", _LATIN_LETTERS_AND_SPACES, ""), _PLAIN_LETTERS, ""
        ),
    )
    df = compute_once(
        df,
        rare=array(*[regexp_count("marks", lit(pattern)) for pattern in _RARE_CLASSES]),
    )
    n_letters = col("word_chars") - F.length("marks")
    n_whitespace = F.length("text") - col("word_chars")
    return df.withColumn(
        "classes",
        concat(
            array(n_letters, n_whitespace), _append_remainder("rare", F.length("marks"))
        ),
    )


def _array_sum(counts: Column | str) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)


def _append_remainder(counts_col: str, total: Column) -> Column:
    """Append `total` minus the sum of the counts to the counts array."""
    return concat(counts_col, array(total - _array_sum(counts_col)))


def _median_class_shares() -> Column:
    """Return each class's median per-document proportion, in thousandths to keep the aggregation state small."""
    proportions = [
        F.round(try_divide(col("classes")[index] * 1000.0, "length"))
        for index in range(_CLASS_COUNT)
    ]
    return array(*[zeroifnull(ceil(median(proportion))) for proportion in proportions])


def _rank_top_words(counts_df: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` most frequent alphabetic words per language, with their `count` and `rank`."""
    # As a sort key, the regex runs once per distinct word. As a filter it would be pushed down to every occurrence.
    ranked_df = counts_df.withColumn(
        "spelled", col("word").rlike(r"^[\p{L}\p{M}]+\z")
    ).withColumn(
        "rank",
        row_number().over(
            Window.partitionBy("lang").orderBy(desc("spelled"), desc("count"), "word")
        ),
    )
    return ranked_df.filter((col("rank") <= top_k) & col("spelled")).select(
        "lang", "word", "count", "rank"
    )


def _find_common_words(texts_df: DataFrame, top_k: int, min_words: int) -> DataFrame:
    """Return the `total` word count and exact `top` words of each language with at least `min_words` words.

    To avoid shuffling the full vocabulary, short words are counted individually and long words by hash bucket. A
    bucket's count is an upper bound for its words, so only buckets that reach the count of the k-th short word
    are recounted per word.
    """
    words_df = texts_df.filter("lang IS NOT NULL").select(
        "lang", explode(split_words(col("text"))).alias("word")
    )
    bucket = when(
        F.length("word") > _SHORT_WORD_LENGTH, pmod(F.hash("word"), _LONG_WORD_BUCKETS)
    ).otherwise(-1)
    words_df = words_df.withColumn("bucket", bucket)
    coarse_counts_df = materialize(
        words_df.groupBy(
            "lang", "bucket", expr("if(bucket < 0, word, '') AS word")
        ).count(),
        "word-counts",
    )
    eligible_langs_df = (
        coarse_counts_df.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") >= min_words)
    )

    short_words_df = materialize(
        _rank_top_words(coarse_counts_df.filter("bucket < 0"), top_k), "short-words"
    )
    cutoffs_df = eligible_langs_df.join(
        short_words_df.filter(col("rank") == top_k).selectExpr("lang", "count AS bar"),
        "lang",
        "left",
    )
    heavy_buckets_df = (
        coarse_counts_df.join(cutoffs_df, "lang")
        .filter("bucket >= 0 AND count >= ifnull(bar, 0)")
        .select("lang", "bucket")
    )
    long_words_df = (
        words_df.join(
            materialize(heavy_buckets_df, "heavy-buckets"),
            ["lang", "bucket"],
            "left_semi",
        )
        .groupBy("lang", "word")
        .count()
    )
    top_words = _rank_top_words(
        short_words_df.drop("rank").unionByName(long_words_df), top_k
    ).groupBy("lang")
    top_words = top_words.agg(
        sort_array(collect_list(struct("rank", "word", "count"))).alias("top")
    )
    return eligible_langs_df.join(top_words, "lang", "left").withColumn(
        "top", ifnull("top", array())
    )


def build_reference_profiles(
    docs: DataFrame, common_words: int = 12, min_words: int = 2000
) -> ReferenceProfiles:
    """Profile the character classes and the `common_words` most frequent words per `lang`, over all of `docs`.

    Class proportions are medians across documents, so low-quality outliers don't skew the reference.
    Common words must be alphabetic; ties are broken by code point order. A language needs at least `min_words`
    words to get its own profile, regardless of the number of languages.
    """
    texts_df = docs.select(col("lang").cast("string"), whole_text().alias("text"))
    class_counts_df = _with_class_counts(texts_df).select(
        "lang", "classes", F.length("text").alias("length")
    )
    medians_df = class_counts_df.rollup("lang").agg(
        _median_class_shares().alias("usual_classes"), grouping("lang").alias("pooled")
    )
    medians_df = materialize(medians_df, "language-classes")
    pooled_row = medians_df.filter("pooled = 1").first()

    languages_df = (
        _find_common_words(texts_df, common_words, min_words)
        .join(medians_df, "lang")
        .select(
            "lang",
            "usual_classes",
            col("top.word").alias("common_words"),
            _append_remainder("top.count", col("total")).alias("usual_words"),
        )
    )
    return ReferenceProfiles(
        materialize(languages_df, "languages"),
        pooled_row.usual_classes if pooled_row else [0] * _CLASS_COUNT,
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two count arrays, or null if either is null or sums to 0."""

    def normalize(counts: Column) -> Column:
        return zip_with(
            counts,
            array_repeat(_array_sum(counts), size(counts)),
            lambda count, total: try_divide(count, total),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        normalize(left),
        normalize(right),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, x: acc + x)))


def _exceeds_distance_limit(
    distance_col: str, counts_col: str, limit: float, min_length: int
) -> Column:
    """Check whether a distance exceeds its limit by more than sampling noise explains.

    The expected squared distance for n samples over k classes is about 0.2 k / n. The tolerance is twice that.
    """
    length = _array_sum(counts_col)
    max_squared_distance = limit**2 + try_divide(0.4 * size(counts_col), length)
    return ifnull(
        (length >= min_length) & (col(distance_col) ** 2 > max_squared_distance),
        lit(False),
    )


def _with_window_hashes(df: DataFrame) -> DataFrame:
    """Add `windows`, a 32-bit hash of each 5-gram in `words`, without building the 5-gram strings."""

    def combine_hashes(prefix_col: str, prefix_length: int, suffix_col: str) -> Column:
        suffix_hashes = F.slice(suffix_col, prefix_length + 1, size(suffix_col))
        return zip_with(
            prefix_col,
            suffix_hashes,
            lambda prefix, suffix: prefix.bitwiseXOR(shiftleft(suffix, prefix_length)),
        )

    df = compute_once(df, singles=transform("words", lambda word: F.hash(word)))
    df = compute_once(df, pairs=combine_hashes("singles", 1, "singles"))
    df = df.withColumn("fours", combine_hashes("pairs", 2, "pairs"))
    n_windows = greatest(size("words") - (REPEAT_WINDOW - 1), lit(0))
    return compute_once(
        df, windows=F.slice(combine_hashes("fours", 4, "singles"), 1, n_windows)
    )


def _filter_duplicate_entries(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    """Return the entries of a sorted array whose `key` occurs more than once."""
    return F.filter(
        sorted_col,
        lambda x, i: key(x).isin(
            key(get(sorted_col, i - 1)), key(get(sorted_col, i + 1))
        ),
    )


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of `words` covered by 5-grams that occur more than once.

    Candidate duplicates are found by hash, then compared by text to rule out hash collisions.
    """

    def decode_window(entry: Column) -> Column:
        position = entry.bitwiseAND((1 << 32) - 1).cast("int")
        window = concat_ws(
            " ", *[get("words", position + offset) for offset in range(REPEAT_WINDOW)]
        )
        return struct(window.alias("window"), position.alias("at"))

    # Pack the hash (high 32 bits) and position (low 32 bits) into a long, which sorts much faster than a struct.
    packed = transform(
        "windows",
        lambda window_hash, position: shiftleft(window_hash.cast("long"), 32)
        + position,
    )
    has_duplicate_hashes = size(array_distinct("windows")) < size("windows")
    df = compute_once(
        _with_window_hashes(df), by_hash=when(has_duplicate_hashes, sort_array(packed))
    )
    candidates = _filter_duplicate_entries(
        "by_hash", lambda entry: shiftright(entry, 32)
    )
    df = compute_once(df, by_words=sort_array(transform(candidates, decode_window)))
    df = compute_once(
        df,
        starts=sort_array(
            _filter_duplicate_entries("by_words", lambda entry: entry["window"])["at"]
        ),
    )
    starts = col("starts")
    newly_covered = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return df.withColumn("n_repeat_words", zeroifnull(_array_sum(newly_covered)))


def _join_and_pad(words: Column, separator: str) -> Column:
    """Join the words with `separator` and pad the result with a space at each end."""
    return concat(lit(" "), concat_ws(separator, words), lit(" "))


def _with_word_counts(df: DataFrame) -> DataFrame:
    """Add `word_counts`: the count of each of the `common_words` in `words`, then the count of all other words."""
    padded_text = col("spaced")

    def count_occurrences(word: Column) -> Column:
        padded_word = concat(lit(" "), word, lit(" "))
        return (
            (
                octet_length(padded_text)
                - octet_length(replace(padded_text, padded_word))
            )
            / octet_length(padded_word)
        ).cast("int")

    # Extract the common words in a single pass, so that each per-word count scans a much shorter string.
    common_word_pattern = concat(
        lit(r" (\Q"), array_join("common_words", r"\E|\Q"), lit(r"\E)(?= )")
    )
    matches = regexp_extract_all(
        _join_and_pad(col("words"), " "), common_word_pattern, 1
    )
    df = compute_once(df, spaced=_join_and_pad(matches, "  "))
    df = compute_once(df, found=transform("common_words", count_occurrences))
    return df.withColumn("word_counts", _append_remainder("found", size("words")))


def apply_quality_rules(
    docs: DataFrame,
    profiles: ReferenceProfiles,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the rules. The added columns are:

    - `n_words` and `word_chars`: the number of words, split on ASCII whitespace, and of code points in them;
    - `n_symbols` and `n_dup_lines`: the number of `#*$%&|<>` characters and of non-blank lines repeating an earlier one;
    - `n_repeat_words`: the number of words covered by 5-grams that occur more than once;
    - `base_failed`: the text has fewer than ten words, or over 20% of them are repeats;
    - `class_distance` and `word_distance`: the distances from the reference profile for its `lang`;
    - `kept`: not `base_failed`, and both distances are within `thresholds`. Short texts skip the distance checks.

    Empty and null texts have zero counts and null distances, and fail. If `lang` is null or has no profile,
    character classes are compared with the pooled profile and `word_distance` is null. Each row is evaluated
    independently on its full text, including duplicates and rows with null ids. Existing columns with the output
    names are overwritten, and empty input produces empty output. There is no shuffle unless the profiles are too
    large to broadcast.
    """
    df = prefix_input_columns(docs, lang=col("lang").cast("string"), text=whole_text())
    lines = F.filter(
        split("text", "\n"), lambda line: btrim(line, lit(string.whitespace)) != ""
    )
    df = compute_once(df, words=split_words(col("text")), lines=lines)
    df = _with_class_counts(_with_repeat_word_count(df))
    df = _with_word_counts(df.join(profiles.languages, "lang", "left"))
    reference_classes = ifnull("usual_classes", lit(profiles.pooled_classes))
    df = compute_once(
        df.withColumn("word_chars", col("word_chars").cast("long")),
        n_words=size("words").cast("long"),
        n_symbols=col("rare")[_RARE_CLASSES.index(_SYMBOL_PATTERN)].cast("long"),
        n_dup_lines=(size("lines") - size(array_distinct("lines"))).cast("long"),
        class_distance=jensen_shannon_distance(col("classes"), reference_classes),
        word_distance=jensen_shannon_distance(col("word_counts"), col("usual_words")),
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    is_class_outlier = _exceeds_distance_limit(
        "class_distance", "classes", thresholds.class_distance, thresholds.min_chars
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance", "word_counts", thresholds.word_distance, thresholds.min_words
    )
    flagged_df = df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_class_outlier | is_word_outlier),
        }
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return restore_input_columns(
        flagged_df,
        *count_cols,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )

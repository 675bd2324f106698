"""Remove boilerplate lines, including variants that differ only in a date, name or counter.

Lines are parsed like log messages, using the fixed-depth tree from Drain (He et al., 2017): the first level is the
token count and the following levels are the leading tokens. Within a leaf, a token's support is the number of lines
that have it at the same position. Each line keeps its highest-support tokens and the rest become `<*>`. Unlike
incremental merging, this is order-independent and built from aggregations, so it scales to leaves of any size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from waitlens.llm.documents import (
    skew_join_summary,
    settle,
    text_digest,
    prefix_input_columns,
    restore_input_columns,
    whole_text,
)
from waitlens.operators.frames import compute_once
from waitlens.scratch import materialize

WILDCARD = "<*>"
# Tokens containing a digit, an email address or a URL are masked as variables before template extraction.
_VARIABLE = r"[0-9@]|://"
_NAME = r"^\P{L}*\p{Lu}"
_UNUSUAL_GAPS = ("  ", "\t", "\v", "\f", "\r")


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for extracting line templates and deciding which ones recur.

    The parse tree branches on the first `leading_tokens` tokens. A template is recurring if it appears in at least
    `min_texts` distinct texts. It keeps at least `constant_share` of a line's tokens, and no fewer than
    `min_constants`, so that unrelated short sentences don't collapse into one template.

    Weak matches require `min_texts_if_weak` texts. These are lines with fewer than `min_constants` tokens, which can
    match by chance, and lines that differ in ordinary words (such as edited sentences) rather than only in names,
    numbers or addresses.
    """

    leading_tokens: int = 2
    min_texts: int = 2
    constant_share: float = 0.7
    min_constants: int = 5
    min_texts_if_weak: int = 3


@dataclass(frozen=True)
class RecurringLines:
    """Recurring templates and the lines that match them.

    `templates` has columns `template_id`, `template` and `n_texts`; `lines` has `digest`, `line_no` and `template_id`.
    """

    templates: DataFrame
    lines: DataFrame


def _normalize_whitespace(line: Column) -> Column:
    """Trim `line` and collapse whitespace to single spaces. A substring check skips the regex for most lines."""
    needs_normalization = reduce(or_, map(line.contains, _UNUSUAL_GAPS))
    return trim(
        when(
            needs_normalization, regexp_replace(line, r"[ \t\x0B\f\r]+", " ")
        ).otherwise(line)
    )


def _count_tokens(spaced: str) -> Column:
    """Count tokens without splitting. The `spaced` column must hold non-blank lines with normalized whitespace."""
    return octet_length(spaced) - octet_length(replace(spaced, lit(" "))) + 1


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(
        tokens, lambda token: when(token.rlike(_VARIABLE), WILDCARD).otherwise(token)
    )


def _filter_recurring_groups(
    rows: DataFrame, keys: list[str], rule: TemplateRule
) -> DataFrame:
    """Return the groups (leaves or wordings) that appear in enough distinct texts.

    All lines in a group have the same token count, so grouping by `short` as well never splits a group.
    """
    text_counts = rows.groupBy(*keys, "short").agg(
        count_distinct("digest").alias("n_texts")
    )
    min_texts = when(
        col("short"), max(rule.min_texts, rule.min_texts_if_weak)
    ).otherwise(rule.min_texts)
    return text_counts.filter(col("n_texts") >= min_texts).drop("short")


def _get_lines_in_frequent_leaves(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return `digest`, `line_no`, `leaf`, `short` and the masked `pattern` for lines whose leaf spans enough texts."""
    texts = docs.select(text_digest().alias("digest"), whole_text().alias("text"))
    lines = texts.select(
        "digest", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = compute_once(lines, spaced=_normalize_whitespace(col("line"))).filter(
        col("spaced") != ""
    )
    leading_tokens = split(substring_index("spaced", " ", rule.leading_tokens), " ")
    lines = compute_once(
        lines, n_tokens=_count_tokens("spaced"), leading=leading_tokens
    )
    leaf = xxhash64("n_tokens", _mask_variable_tokens(col("leading")))
    is_short = (col("n_tokens") < rule.min_constants).alias("short")
    line_leaves = materialize(
        lines.select("digest", "line_no", leaf.alias("leaf"), is_short), "line-leaves"
    )

    candidates = skew_join_summary(
        line_leaves,
        _filter_recurring_groups(line_leaves, ["leaf"], rule),
        "leaf",
        "left_semi",
    )
    line_refs = collect_set(struct("line_no", "leaf", "short")).alias("wanted")
    candidates = settle(candidates.groupBy("digest").agg(line_refs), "wanted")
    matched = compute_once(
        texts.dropDuplicates(["digest"]).join(candidates, "digest"),
        lines=split("text", "\n"),
    )
    selected_lines = transform(
        "wanted", lambda ref: ref.withField("line", col("lines")[ref["line_no"]])
    )
    matched = compute_once(
        matched.select("digest", inline(selected_lines)),
        spaced=_normalize_whitespace(col("line")),
    )
    matched = compute_once(
        matched,
        masked=when(
            col("spaced").rlike(_VARIABLE), _mask_variable_tokens(split("spaced", " "))
        ),
    )
    # Once masked, rows of numbers would all match each other, so lines that are mostly variables stay unmasked.
    is_mostly_words = 2 * array_size(array_remove("masked", WILDCARD)) >= array_size(
        "masked"
    )
    pattern = when(is_mostly_words, array_join("masked", " ")).otherwise(col("spaced"))
    return settle(
        matched.select("digest", "line_no", "leaf", "short", pattern.alias("pattern")),
        "shared-lines",
    )


def _min_constant_tokens(length: Column, rule: TemplateRule) -> Column:
    """Return the minimum number of constant tokens in the template of a line with `length` tokens."""
    return least(
        length, greatest(ceil(length * rule.constant_share), lit(rule.min_constants))
    )


def _get_supported_patterns(lines: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return `pattern_id`, `tokens` and per-token `supports` for each distinct pattern whose template may recur.

    Lines with the same template share all of its constant tokens. A line that shares fewer tokens than that with the
    rest of its leaf must have a unique template, so it is pruned. Support is looked up only for shared tokens.
    """
    patterns = (
        lines.groupBy("leaf", "pattern")
        .agg(count("*").alias("votes"))
        .select("*", _pattern_id())
    )
    pattern_tokens = patterns.select(
        "pattern_id",
        "leaf",
        "votes",
        posexplode(split("pattern", " ")).alias("at", "token"),
    )
    pattern_tokens = pattern_tokens.select(
        "pattern_id", "votes", "at", xxhash64("leaf", "at", "token").alias("choice")
    )
    token_support = pattern_tokens.groupBy("choice").agg(
        F.sum("votes").alias("support")
    )
    shared_tokens = skew_join_summary(
        pattern_tokens,
        token_support.filter(col("support") >= min(2, rule.min_texts)),
        "choice",
    )
    # Repartition first: each task holds few tokens per line, so map-side aggregation wouldn't shrink the shuffle.
    shared_tokens = (
        shared_tokens.select("pattern_id", "at", "support")
        .repartition("pattern_id")
        .groupBy("pattern_id")
    )
    shared_tokens = shared_tokens.agg(
        collect_list(struct("at", "support")).alias("shared")
    )

    joined = patterns.select("pattern_id", "pattern").join(shared_tokens, "pattern_id")
    candidates = joined.filter(
        size("shared") >= _min_constant_tokens(_count_tokens("pattern"), rule)
    )
    candidates = compute_once(candidates, tokens=split("pattern", " "))
    unshared_positions = array_except(sequence(lit(0), size("tokens") - 1), "shared.at")
    unshared_supports = transform(
        unshared_positions,
        lambda pos: struct(pos.alias("at"), lit(1).cast("long").alias("support")),
    )
    return candidates.select(
        "pattern_id",
        "tokens",
        sort_array(concat("shared", unshared_supports))["support"].alias("supports"),
    )


def _extract_templates(lines: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return the `template` of each pattern from `_get_supported_patterns`, and a `wording` hash that ignores names."""
    min_support = sort_array("supports", asc=False)[
        _min_constant_tokens(size("supports"), rule) - 1
    ]
    patterns = compute_once(_get_supported_patterns(lines, rule), needed=min_support)
    template_tokens = zip_with(
        "tokens",
        "supports",
        lambda token, support: when(support >= col("needed"), token).otherwise(
            WILDCARD
        ),
    )
    variable_words = F.filter(
        "tokens",
        lambda token, pos: (col("supports")[pos] < col("needed")) & ~token.rlike(_NAME),
    )
    templates = compute_once(patterns, template=array_join(template_tokens, " "))
    wording_hash = xxhash64("template", array_remove(variable_words, WILDCARD))
    return templates.select("pattern_id", "template", wording_hash.alias("wording"))


def _pattern_id() -> Column:
    return xxhash64("pattern").alias("pattern_id")


def _find_recurring_templates(
    templated_lines: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return `template_id` and `n_texts` for templates that recur, either with one wording or across several."""
    text_counts = templated_lines.groupBy("template_id").agg(
        count_distinct("digest").alias("n_texts")
    )
    recurring_wordings = _filter_recurring_groups(
        templated_lines, ["template_id", "wording"], rule
    ).select("template_id", lit(True).alias("alike"))
    is_recurring = col("alike") | (
        col("n_texts") >= max(rule.min_texts, rule.min_texts_if_weak)
    )
    return (
        text_counts.join(recurring_wordings.distinct(), "template_id", "left")
        .filter(is_recurring)
        .drop("alike")
    )


def find_recurring_lines(
    docs: DataFrame, rule: TemplateRule = TemplateRule()
) -> RecurringLines:
    """Extract the templates that recur across `docs` and find the lines that match them.

    Text is split into lines on line feeds and into tokens on ASCII whitespace. Blank lines have no template. Tokens
    with equal support are either all kept or all masked. Duplicate texts count once, since removing them is left to
    near-duplicate detection. Lines repeated within a text also count once.
    """
    lines = _get_lines_in_frequent_leaves(docs, rule)
    pattern_templates = settle(
        _extract_templates(lines, rule).withColumn("template_id", xxhash64("template")),
        "templates",
    )
    templated_lines = lines.select("digest", "line_no", "short", _pattern_id()).join(
        pattern_templates.drop("template"), "pattern_id"
    )
    templated_lines = materialize(templated_lines.drop("pattern_id"), "typed-lines")
    recurring = materialize(
        _find_recurring_templates(templated_lines, rule), "recurring-templates"
    )
    templates = (
        pattern_templates.drop("pattern_id", "wording")
        .distinct()
        .join(recurring, "template_id")
    )
    return RecurringLines(
        templates,
        templated_lines.drop("short", "wording").join(
            recurring, "template_id", "left_semi"
        ),
    )


def drop_recurring_lines(docs: DataFrame, recurring: RecurringLines) -> DataFrame:
    """Remove the lines found by `find_recurring_lines` from `text`, and add `n_lines` and `n_dropped`.

    The remaining lines keep their order and content. Documents are retained even if they end up empty. Null text stays
    null, and both null and empty text have zero lines. There is no limit on line or text length. Duplicate texts are
    cleaned identically, regardless of id. Input columns with the same names as the output columns are overwritten.
    Empty input returns an empty DataFrame.
    """
    dropped_lines = recurring.lines.groupBy("digest").agg(
        collect_list("line_no").alias("dropped")
    )
    df = skew_join_summary(
        prefix_input_columns(docs, digest=text_digest(), text=col("text")),
        dropped_lines,
        "digest",
        "left",
    )
    df = compute_once(df, lines=split(whole_text(), "\n"))
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    output_columns = {
        "text": ifnull(cleaned_text, "text"),
        "n_lines": when(col("text") != "", size("lines")).otherwise(0).cast("long"),
        "n_dropped": zeroifnull(array_size("dropped")).cast("long"),
    }
    return restore_input_columns(df.withColumns(output_columns), *output_columns)

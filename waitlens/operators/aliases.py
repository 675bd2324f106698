"""Ride name standardization using manually maintained alias rules.

Each function applies one kind of rule once, without chaining. The matching rule with the lowest `rule_no`
replaces the whole name; unmatched names and nulls are unchanged. The result is written to `into` if given,
and otherwise overwrites `column`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, ifnull, min_by

from waitlens.functions.text import fold_name, upper_case
from waitlens.operators.substrings import (
    find_contained_patterns,
    with_contained_entries,
)
from waitlens.scratch import materialize


def select_alias_rules(aliases: DataFrame, match_kind: str) -> DataFrame:
    """Return each distinct `pattern` of `match_kind` with the `canonical` name from its lowest-numbered rule."""
    rules = aliases.filter(col("match_kind") == match_kind)
    return rules.groupBy("pattern").agg(
        min_by("canonical", "rule_no").alias("canonical")
    )


def _apply_alias_rules(
    rows: DataFrame, rules: DataFrame, column: str, into: str | None
) -> DataFrame:
    joined_df = rows.withColumn("pattern", col(column)).join(rules, "pattern", "left")
    return joined_df.withColumn(into or column, ifnull("canonical", column)).drop(
        "pattern", "canonical"
    )


def alias_exact(
    rows: DataFrame, aliases: DataFrame, column: str, into: str | None = None
) -> DataFrame:
    """Apply the `exact` rules, whose pattern must be identical to the name."""
    return _apply_alias_rules(rows, select_alias_rules(aliases, "exact"), column, into)


def alias_folded(
    rows: DataFrame, aliases: DataFrame, column: str, into: str | None = None
) -> DataFrame:
    """Apply the `folded` rules, whose pattern must equal the normalized name.

    Each distinct name is normalized once, which scans `column` a second time; materialize `rows` if it is expensive.
    """
    distinct_names = (
        rows.select(col(column).alias("spelling"))
        .distinct()
        .withColumn("pattern", fold_name("spelling"))
    )
    matched_df = distinct_names.join(select_alias_rules(aliases, "folded"), "pattern")
    return _apply_alias_rules(
        rows, matched_df.selectExpr("spelling AS pattern", "canonical"), column, into
    )


def alias_contains(
    rows: DataFrame, aliases: DataFrame, column: str, into: str | None = None
) -> DataFrame:
    """Apply the `contains` rules, whose pattern must be a substring of the upper-cased name.

    Each distinct name is looked up once in an index of the rules, which scans `column` a second time; materialize `rows`
    if it is expensive. For streaming input the names aren't known in advance, so each row is looked up by its n-grams.
    """
    rules = aliases.filter("match_kind = 'contains'").select(
        "rule_no", "pattern", "canonical"
    )
    if rows.isStreaming:
        matches = with_contained_entries(
            rows, upper_case(column), rules, into="matching_rules"
        )
        canonical = expr("get(matching_rules, 0).canonical")
        return matches.withColumn(into or column, ifnull(canonical, column)).drop(
            "matching_rules"
        )
    distinct_names = rows.select(col(column).alias("spelling")).distinct()
    uppercased_names = materialize(
        distinct_names.withColumn("text", upper_case("spelling")), "names"
    )
    matches = (
        find_contained_patterns(uppercased_names, rules)
        .join(rules, "pattern")
        .groupBy("text")
    )
    first_matches = matches.agg(
        expr("min(struct(rule_no, pattern, canonical)).canonical AS canonical")
    )
    name_mapping = materialize(
        uppercased_names.join(first_matches, "text").selectExpr(
            "spelling AS pattern", "canonical"
        ),
        "renamed",
    )
    return _apply_alias_rules(rows, name_mapping, column, into)


def with_display_name(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `name`, the ride's display name and lookup key, by applying the `exact` rules to `ride_name`."""
    return alias_exact(rows, aliases, "ride_name", into="name")

"""Audit the manually maintained substring alias rules to find which are unused and why.

The first rule that matches a name wins, so a short pattern near the top of the list silently shadows longer ones
below it. Both names and rules are matched through the n-gram index to avoid a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from waitlens.functions.text import upper_case
from waitlens.operators.filters import drop_incomplete
from waitlens.operators.substrings import find_contained_patterns
from waitlens.scratch import materialize

_USAGE_AGGREGATES = {
    "names_matched": "count(*)",
    "readings_matched": "sum(readings)",
    "names_won": "count_if(rule_no = winner)",
    "readings_won": "sum(if(rule_no = winner, readings, 0))",
    "readings_renamed": "sum(if(rule_no = winner AND ride_name != canonical, readings, 0))",
}


def _find_matching_rules(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct `text` to every rule whose pattern it contains, adding the lowest `rule_no` as `winner`."""
    matches = materialize(
        find_contained_patterns(texts, rules).join(rules, "pattern"), "matching-rules"
    )
    return matches.join(
        matches.groupBy("text").agg(F.min("rule_no").alias("winner")), "text"
    )


def compute_rule_usage(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the names and readings that each `rule_no` matches, wins and renames. Rules with no match are omitted."""
    name_counts = (
        drop_incomplete(observations, "ride_name")
        .groupBy("ride_name")
        .agg(count("*").alias("readings"))
    )
    names = materialize(
        name_counts.withColumn("text", upper_case("ride_name")), "names"
    )
    matches = names.join(_find_matching_rules(names, rules), "text")
    return matches.groupBy("rule_no").agg(
        *[F.expr(expr).alias(name) for name, expr in _USAGE_AGGREGATES.items()]
    )


def find_shadowed_rules(rules: DataFrame) -> DataFrame:
    """Return each `rule_no` that is unreachable because its pattern contains that of the earlier rule `shadowed_by`."""
    patterns = rules.selectExpr("pattern AS text", "rule_no")
    matches = find_contained_patterns(patterns, rules).join(rules, "pattern")
    first_matches = matches.groupBy("text").agg(F.min("rule_no").alias("shadowed_by"))
    return (
        patterns.join(first_matches, "text")
        .filter("shadowed_by < rule_no")
        .drop("text")
    )


def audit_substring_rules(observations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return every `contains` rule with its usage counts, `shadowed_by` and the first applicable `verdict`:

    - `used`: it is the first match for at least one stored name;
    - `not_upper_case`: it can never match, because names are upper-cased first;
    - `shadowed`: an earlier rule matches everything it matches. Move it up or remove it;
    - `outranked`: earlier rules take precedence for all the stored names that it matches;
    - `unmatched`: no stored name contains its pattern.
    """
    rules = aliases.filter("match_kind = 'contains'").select(
        "rule_no", "pattern", "canonical"
    )
    usage = rules.join(
        compute_rule_usage(observations, rules), "rule_no", "left"
    ).fillna(0, list(_USAGE_AGGREGATES))
    verdict = (
        when(col("names_won") > 0, "used")
        .when(col("pattern") != upper_case("pattern"), "not_upper_case")
        .when(col("shadowed_by").isNotNull(), "shadowed")
        .when(col("names_matched") > 0, "outranked")
        .otherwise("unmatched")
    )
    return usage.join(find_shadowed_rules(rules), "rule_no", "left").withColumn(
        "verdict", verdict
    )

"""Audits of ride names, alias rules and ride identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.operators import rides
from waitlens.plans.inputs import load_local_readings
from waitlens.quality import names, rules
from waitlens.sources.tables import TableReader


def name_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match keys and display name for each stored ride name."""
    return names.name_match_keys(TableReader(spark, folder)["observations"])


def apply_alias_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the result of applying each alias rule type to every stored ride name."""
    tables = TableReader(spark, folder)
    return names.preview_alias_rules(tables["observations"], tables["ride_aliases"])


def audit_substring_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each substring alias rule matches and takes precedence, or why it has no effect."""
    tables = TableReader(spark, folder)
    return rules.audit_substring_rules(tables["observations"], tables["ride_aliases"])


def follow_alias_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each stored ride name to the end of its alias chain, flagging cycles."""
    tables = TableReader(spark, folder)
    return names.follow_alias_chains(tables["observations"], tables["ride_aliases"])


def learn_ride_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build each park's name-to-ID lookup table from the API dumps."""
    return rides.learn_ride_dictionary(TableReader(spark, folder)["api_dump"]).drop(
        "precedence"
    )


def unmatched_names(spark: SparkSession, folder: str) -> DataFrame:
    """List names in the recovered sources that match no ride ID, with the number of rows that would be dropped."""
    tables = TableReader(spark, folder)
    return names.find_unmatched_recovered_names(
        tables["legacy_export"],
        tables["split_export"],
        tables["rides"],
        tables["ride_aliases"],
    )


def suggest_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest match in the rides table for each misspelled name in the recovered sources."""
    tables = TableReader(spark, folder)
    return names.suggest_name_matches(
        tables["legacy_export"], tables["split_export"], tables["rides"]
    )


def ride_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each ride's name history with validity periods (SCD Type 2)."""
    return names.ride_name_history(load_local_readings(TableReader(spark, folder)))


def ride_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group ride IDs that refer to the same attraction."""
    tables = TableReader(spark, folder)
    return names.ride_identity_groups(tables["observations"], tables["ride_aliases"])

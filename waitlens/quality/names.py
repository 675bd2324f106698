"""Data quality audits for ride names and the alias rules and ride lists used to standardize them.

Each audit deduplicates names first, so string processing cost doesn't grow with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    expr,
    lag,
    lead,
    length,
    levenshtein,
    struct,
)

from waitlens.functions.text import fold_name, strip_accents, title_case
from waitlens.operators.aliases import (
    alias_contains,
    alias_exact,
    alias_folded,
    select_alias_rules,
    with_display_name,
)
from waitlens.operators.filters import drop_incomplete
from waitlens.operators.graphs import resolve_chains, label_connected_components
from waitlens.operators.rides import (
    count_names,
    build_normalized_ride_lookup,
    build_ride_dictionary,
    resolve_by_normalized_name,
    resolve_ride_id,
    unmatched_names,
)
from waitlens.scratch import materialize


def _count_readings_by_name(observations: DataFrame, *keys: str) -> DataFrame:
    named_readings = drop_incomplete(observations, *keys, "ride_name")
    return named_readings.groupBy(*keys, "ride_name").agg(count("*").alias("readings"))


def name_match_keys(observations: DataFrame) -> DataFrame:
    """Return each stored name's match keys, display form and number of `spellings` sharing its normalized form."""
    match_keys = _count_readings_by_name(observations).select(
        "ride_name",
        fold_name("ride_name").alias("folded"),
        strip_accents("ride_name").alias("unaccented"),
        title_case("ride_name").alias("titled"),
        "readings",
    )
    return match_keys.withColumn(
        "spellings", count("*").over(Window.partitionBy("folded"))
    )


def preview_alias_rules(observations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each stored name with its reading count and the result of applying each kind of alias rule."""
    names = _count_readings_by_name(observations, "park_id")
    names = alias_exact(names, aliases, "ride_name", into="by_exact")
    names = alias_folded(names, aliases, "ride_name", into="by_folded")
    names = alias_contains(names, aliases, "ride_name", into="by_contains")
    return names.select(
        "park_id", "ride_name", "by_exact", "by_folded", "by_contains", "readings"
    )


def follow_alias_chains(observations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each stored name transitively through the `exact` alias rules, flagging cycles.

    Jobs apply the rules only once, so a name with more than one hop needs a direct rule to its final name.
    """
    edges = select_alias_rules(aliases, "exact").selectExpr(
        "pattern AS source", "canonical AS target"
    )
    chains = resolve_chains(edges).withColumnRenamed("source", "ride_name")
    return (
        _count_readings_by_name(observations, "park_id")
        .join(chains, "ride_name", "left")
        .selectExpr(
            "park_id",
            "ride_name",
            "if(loops IS NULL, ride_name, target) AS final_name",
            "int(if(loops IS NULL, 0, hops)) AS hops",
            "ifnull(loops, false) AS loops",
            "readings",
        )
    )


def find_unmatched_recovered_names(
    legacy_export: DataFrame,
    split_export: DataFrame,
    rides: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Return names that the legacy and split export adapters cannot resolve to a ride id, with dropped row counts."""
    legacy_names = resolve_by_normalized_name(
        count_names(legacy_export, "ride"), rides, "ride"
    ).withColumn("name", col("ride"))
    split_names = resolve_ride_id(
        count_names(with_display_name(split_export, aliases)),
        build_ride_dictionary(rides),
    )
    legacy_unmatched = unmatched_names(legacy_names).selectExpr(
        "'legacy_export' AS source", "*"
    )
    return legacy_unmatched.unionByName(
        unmatched_names(split_names).selectExpr("'split_export' AS source", "*")
    )


def suggest_name_matches(
    legacy_export: DataFrame,
    split_export: DataFrame,
    rides: DataFrame,
    max_distance: int = 3,
) -> DataFrame:
    """Suggest aliases by fuzzy matching each misspelled recovered name to the closest listed ride in its park.

    Candidates are ranked by Levenshtein distance between normalized names, with ties broken by highest ride id.
    """
    all_names = legacy_export.selectExpr("park_id", "ride AS name").unionByName(
        split_export.selectExpr("park_id", "ride_name AS name")
    )
    name_counts = count_names(drop_incomplete(all_names, "name")).withColumn(
        "spelt", fold_name("name")
    )
    names = name_counts.withColumn("length", length("spelt"))
    # Block on length: an edit changes it by at most one, so only lengths within `max_distance` can match.
    candidate_lengths = f"sequence(length(folded) - {max_distance:d}, length(folded) + {max_distance:d})"
    ride_lookup = build_normalized_ride_lookup(rides).selectExpr(
        "park_id",
        "folded",
        "id AS ride_id",
        "name AS ride_name",
        f"explode({candidate_lengths}) AS length",
    )
    candidates = names.join(ride_lookup, ["park_id", "length"]).withColumn(
        "distance", levenshtein("spelt", "folded", max_distance)
    )
    best_matches = (
        candidates.filter("distance >= 0")
        .groupBy("park_id", "name", "row_count")
        .agg(
            expr(
                "max_by(struct(ride_id, ride_name, distance), struct(-distance, ride_id)) AS best"
            )
        )
    )
    return best_matches.filter("best.distance > 0").select(
        "park_id", "name", "best.*", "row_count"
    )


def ride_name_history(readings: DataFrame) -> DataFrame:
    """Build each ride's name history with validity dates (SCD Type 2), using each day's most frequent name."""
    ride_key = ["park_id", "ride_id"]
    daily_names = (
        _count_readings_by_name(readings, *ride_key, "local_date")
        .groupBy(*ride_key, "local_date")
        .agg(expr("min(struct(-readings, ride_name)).ride_name AS ride_name"))
    )
    date_window = Window.partitionBy(*ride_key).orderBy("local_date")
    versions = (
        daily_names.withColumn(
            "renamed", ~equal_null(lag("ride_name").over(date_window), "ride_name")
        )
        .withColumn("version", count_if("renamed").over(date_window).cast("int"))
        .groupBy(*ride_key, "version", "ride_name")
        .agg(F.min("local_date").alias("valid_from"), count("*").alias("day_count"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy(*ride_key).orderBy("version"))
    return versions.select(
        *ride_key,
        "version",
        "ride_name",
        "valid_from",
        valid_to.alias("valid_to"),
        "day_count",
    )


def ride_identity_groups(observations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Group each park's ride ids that refer to the same attraction, linked by shared names or alias rules.

    Alias rules apply to all parks, so the names they link are merged once before rides are grouped per park.
    """
    ride_names = drop_incomplete(observations, "park_id", "ride_id").select(
        "park_id", "ride_id", "ride_name"
    )
    normalized_names = materialize(
        ride_names.distinct().withColumn("ride_name", fold_name("ride_name")),
        "ride-names",
    )
    rules = aliases.filter("match_kind IN ('exact', 'folded')")
    alias_edges = rules.select(
        fold_name("pattern").alias("a"), fold_name("canonical").alias("b")
    )
    merged_names = label_connected_components(
        normalized_names.filter("ride_name != ''"),
        "ride_name",
        alias_edges.filter("a != '' AND b != ''"),
    )

    # Linking each id to the minimum id for its name gives the same connected components as linking all pairs.
    node = struct("park_id", "ride_id")
    min_nodes = merged_names.groupBy("park_id", "ride_name").agg(F.min(node).alias("b"))
    ride_edges = merged_names.join(min_nodes, ["park_id", "ride_name"]).select(
        node.alias("a"), "b"
    )
    rides = (
        normalized_names.select("park_id", "ride_id")
        .distinct()
        .withColumn("component", node)
    )
    members = label_connected_components(rides, "component", ride_edges)
    groups = members.groupBy("component").agg(
        F.min("ride_id").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(groups, "component").drop("component")

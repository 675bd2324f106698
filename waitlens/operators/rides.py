"""Allowlist filtering, land enrichment and name resolution based on the ride list.

A curated park is one that has rows in the ride list. Ride ids are unique within the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ifnull, lit, max_by, struct

from waitlens.functions.columns import is_true
from waitlens.functions.text import fold_name, strip_accents
from waitlens.operators.filters import drop_incomplete
from waitlens.rules import OTHER_LAND


def with_park_flag(df: DataFrame, lookup: DataFrame, into: str) -> DataFrame:
    """Add the boolean column `into`: whether the row's `park_id` exists in `lookup`."""
    park_flags = lookup.select("park_id").distinct().withColumn(into, lit(True))
    return df.join(park_flags, "park_id", "left").withColumn(into, is_true(into))


def with_listed_flag(
    df: DataFrame, rides: DataFrame, ride_id_col: str = "ride_id"
) -> DataFrame:
    """Add `listed`: whether the id in `ride_id_col` is in the park's ride list."""
    listed_rides = rides.selectExpr(
        "park_id", f"ride_id AS `{ride_id_col}`", "true AS listed"
    )
    return df.join(listed_rides, ["park_id", ride_id_col], "left").withColumn(
        "listed", is_true("listed")
    )


def with_allowed_flag(df: DataFrame, rides: DataFrame) -> DataFrame:
    """Add `allowed`: true for listed rides of curated parks and for all rows of uncurated parks."""
    flagged = with_listed_flag(with_park_flag(df, rides, "curated"), rides)
    return flagged.withColumn("allowed", expr("listed OR NOT curated")).drop(
        "listed", "curated"
    )


def filter_rides(
    df: DataFrame, rides: DataFrame, ride_id_col: str = "ride_id"
) -> DataFrame:
    """Keep rows whose `ride_id_col` is in the park's ride list. All rows of uncurated parks are dropped."""
    return df.join(
        rides.selectExpr("park_id", f"ride_id AS `{ride_id_col}`"),
        ["park_id", ride_id_col],
        "left_semi",
    )


def filter_allowed_rides(df: DataFrame, rides: DataFrame) -> DataFrame:
    """Drop shows and other unlisted ids from curated parks. All rows of uncurated parks are kept."""
    return with_allowed_flag(df, rides).filter("allowed").drop("allowed")


def assign_park_by_ride(polls: DataFrame, rides: DataFrame) -> DataFrame:
    """Keep poll rows whose `id` is a listed ride, and add that ride's `park_id`."""
    return polls.join(rides.selectExpr("ride_id AS id", "park_id"), "id")


def enrich_land(
    df: DataFrame, rides: DataFrame, ride_id_col: str = "ride_id", into: str = "land"
) -> DataFrame:
    """Set the column `into` to the land from the ride list, joined on `ride_id_col`. Defaults to "others"."""
    lands = rides.selectExpr(
        "park_id", f"ride_id AS `{ride_id_col}`", "land AS listed_land"
    )
    joined = df.join(lands, ["park_id", ride_id_col], "left")
    return joined.withColumn(into, ifnull("listed_land", lit(OTHER_LAND))).drop(
        "listed_land"
    )


def build_normalized_ride_lookup(rides: DataFrame) -> DataFrame:
    """Map each park and normalized name (`folded`) to an `id` and canonical `name`. The highest id breaks ties."""
    grouped = rides.withColumn("folded", fold_name("ride_name")).groupBy(
        "park_id", "folded"
    )
    return grouped.agg(
        F.max("ride_id").alias("id"), max_by("ride_name", "ride_id").alias("name")
    )


def resolve_by_normalized_name(
    df: DataFrame, rides: DataFrame, name_col: str
) -> DataFrame:
    """Add the `id` and canonical `name` of the ride matching `name_col`, ignoring case and accents.

    Both are null if the park has no matching ride. Each distinct name is looked up once.
    """
    distinct_names = (
        df.select("park_id", name_col)
        .distinct()
        .withColumn("folded", fold_name(name_col))
    )
    resolved = distinct_names.join(
        build_normalized_ride_lookup(rides), ["park_id", "folded"]
    ).drop("folded")
    return df.join(resolved, ["park_id", name_col], "left")


def build_ride_dictionary(rides: DataFrame) -> DataFrame:
    """Build a name-to-id dictionary for `resolve_ride_id` from the ride list. The highest id breaks all ties."""
    name_to_id = rides.groupBy("park_id", col("ride_name").alias("name")).agg(
        F.max("ride_id").alias("id")
    )
    return name_to_id.withColumn("precedence", col("id"))


def learn_ride_dictionary(df: DataFrame) -> DataFrame:
    """Infer a name-to-id dictionary for `resolve_ride_id` from rows that have both a `name` and an `id`.

    A name with multiple ids maps to the id with the latest first occurrence, since that is the ride's
    newest id. `id_count` identifies such names and `row_count` counts the supporting rows. `precedence`
    is the name's own first occurrence, so ties resolve to the newest spelling.
    """
    name_id_pairs = (
        drop_incomplete(df, "name", "id")
        .groupBy("park_id", "name", "id")
        .agg(
            F.min(struct("file_path", "line_no")).alias("first_seen"),
            count("*").alias("row_count"),
        )
    )
    return name_id_pairs.groupBy("park_id", "name").agg(
        max_by("id", "first_seen").alias("id"),
        count("*").alias("id_count"),
        F.sum("row_count").alias("row_count"),
        F.min("first_seen").alias("precedence"),
    )


def resolve_ride_id(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the `id` for each row's `name`: by exact match, else by accent-insensitive match, else null.

    `dictionary` has one row per `park_id` and `name`, with an `id` and a `precedence`. The highest precedence
    breaks ties between names that differ only in accents. Matching is case- and whitespace-sensitive.
    """
    exact_lookup = dictionary.selectExpr("park_id", "name", "id AS exact_id")
    unaccented_lookup = (
        dictionary.withColumn("unaccented", strip_accents("name"))
        .groupBy("park_id", "unaccented")
        .agg(max_by("id", "precedence").alias("loose_id"))
    )
    distinct_names = (
        df.select("park_id", "name")
        .distinct()
        .withColumn("unaccented", strip_accents("name"))
    )
    resolved = (
        distinct_names.join(unaccented_lookup, ["park_id", "unaccented"])
        .join(exact_lookup, ["park_id", "name"], "left")
        .selectExpr("park_id", "name", "ifnull(exact_id, loose_id) AS id")
    )
    return df.join(resolved, ["park_id", "name"], "left")


def count_names(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Return the `row_count` per park and name, including null, so each name only needs to be looked up once."""
    return df.groupBy("park_id", name_col).agg(count("*").alias("row_count"))


def unmatched_names(resolved: DataFrame) -> DataFrame:
    """Return the `count_names` rows that did not resolve to an `id`."""
    return resolved.filter("id IS NULL").select("park_id", "name", "row_count")

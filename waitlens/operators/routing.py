"""Route poll files to a park and date by file name, without reading their contents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, ifnull, lit

from waitlens.functions.columns import is_true
from waitlens.functions.paths import file_date, file_name, file_slug, lower_file_name
from waitlens.operators.rides import with_park_flag
from waitlens.operators.substrings import with_contained_entries
from waitlens.rules import DEFAULT_BACKFILL_WINDOW


def _get_slug_patterns(parks: DataFrame) -> DataFrame:
    """Explode each park into one row per file name `pattern`: its current slug and its old slug."""
    return parks.withColumn(
        "pattern", expr("explode(array_compact(array(slug, old_slug)))")
    )


def _with_slug_matches(files: DataFrame, slug_patterns: DataFrame) -> DataFrame:
    """Add the lowercase `file_name`, its `file_date`, and `mentions`: the matching `slug_patterns`, best first."""
    with_name = files.withColumn("file_name", lower_file_name("file_path"))
    with_date = with_name.withColumn("file_date", file_date("file_name"))
    return with_contained_entries(
        with_date, col("file_name"), slug_patterns, into="mentions"
    )


def route_files_to_parks(files: DataFrame, parks: DataFrame) -> DataFrame:
    """Add `file_name`, `file_date`, `park_id` and `matches` to every file.

    `matches` counts the parks whose slug or old slug occurs in the lowercase file name. One slug can contain
    another, so `park_id` is the first match ordered by priority, then id; it is null if nothing matches.
    """
    with_matches = _with_slug_matches(
        files, _get_slug_patterns(parks).select("priority", "park_id", "pattern")
    )
    return with_matches.selectExpr(
        "* EXCEPT (mentions)",
        "get(mentions, 0).park_id AS park_id",
        "size(array_distinct(mentions.park_id)) AS matches",
    )


def route_uncurated_files(
    files: DataFrame, parks: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return the files of uncurated parks, with `file_name`, `file_date` and `park_id`.

    Files matching a curated park's current or old slug are excluded, since the cleaning jobs handle them.
    Any other file is routed to the first park, by priority and id, whose current slug is in its name.
    """
    slug_patterns = (
        _get_slug_patterns(with_park_flag(parks, rides, "curated"))
        .filter("curated OR pattern = slug")
        .selectExpr("NOT curated AS uncurated", "priority", "park_id", "pattern")
    )
    # False sorts first, so the top match is an uncurated park only if no curated park matches.
    routed = _with_slug_matches(files, slug_patterns).filter(
        "get(mentions, 0).uncurated"
    )
    return routed.selectExpr(
        "* EXCEPT (mentions)", "get(mentions, 0).park_id AS park_id"
    )


def route_curated_files(
    files: DataFrame, parks: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return the files named exactly `<slug>_<date>.csv` for a curated park, with `file_date` and `park_id`."""
    curated_parks = parks.join(rides, "park_id", "left_semi").select("slug", "park_id")
    parsed = files.withColumns(
        {"slug": file_slug("file_path"), "file_date": file_date("file_path")}
    )
    return parsed.join(curated_parks, "slug").drop("slug")


def find_files_matching_curated_parks(
    files: DataFrame, parks: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return files whose name contains a curated park's current or old slug (case-sensitive), with `named_parks`."""
    slug_patterns = _get_slug_patterns(
        parks.join(rides, "park_id", "left_semi")
    ).select("park_id", "pattern")
    with_matches = with_contained_entries(
        files, file_name("file_path"), slug_patterns, into="mentions"
    )
    return with_matches.filter("size(mentions) > 0").selectExpr(
        "* EXCEPT (mentions)", "mentions.park_id AS named_parks"
    )


def select_by_file_date(routed_files: DataFrame, start: date, end: date) -> DataFrame:
    """Keep files with a `file_date` from `start` to `end` inclusive, regardless of the timestamps they contain."""
    return routed_files.filter(col("file_date").between(start, end))


def with_backfill_window(
    routed_files: DataFrame,
    parks: DataFrame,
    default_window: tuple[date, date] = DEFAULT_BACKFILL_WINDOW,
) -> DataFrame:
    """Add `in_window`: whether a routed file's date falls within its park's backfill window.

    Null bounds fall back to `default_window`. The flag is false for files with no park or date.
    """
    windows = parks.select(
        "park_id",
        ifnull("backfill_start", lit(default_window[0])).alias("window_start"),
        ifnull("backfill_end", lit(default_window[1])).alias("window_end"),
    )
    in_window = is_true(expr("file_date BETWEEN window_start AND window_end"))
    joined = routed_files.join(windows, "park_id", "left")
    return joined.withColumn("in_window", in_window).drop("window_start", "window_end")

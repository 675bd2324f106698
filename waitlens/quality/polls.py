"""Data quality audits for polls and the reference tables used to filter them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from waitlens.functions.clock import MINUTE, utc_date, make_local_time, whole
from waitlens.operators.dedupe import union_sources
from waitlens.operators.filters import drop_incomplete
from waitlens.operators.local_time import localize
from waitlens.operators.opening_hours import parse_calendar_times, with_calendar_verdict
from waitlens.operators.rides import with_listed_flag
from waitlens.rules import MAX_WAIT


def build_calendar_audit(calendar: DataFrame) -> DataFrame:
    """Return each calendar entry with parsed times, a `status`, and the number of `entries` for its park and date.

    Readings are kept only for `open` entries, so any other status except `closed` drops a day unintentionally.
    """
    status_expr = """
        CASE WHEN cal_date IS NULL THEN 'no_date'
             WHEN park_open IS NULL THEN 'no_flag'
             WHEN NOT park_open THEN 'closed'
             WHEN opens IS NULL OR closes IS NULL THEN 'bad_time'
             WHEN closes < opens THEN 'overnight'
             ELSE 'open' END AS status
    """
    return parse_calendar_times(calendar).select(
        "park_id",
        "cal_date",
        "park_open",
        make_local_time("cal_date", "opens").alias("opens_at"),
        make_local_time("cal_date", "closes").alias("closes_at"),
        expr(status_expr),
        count("*").over(Window.partitionBy("park_id", "cal_date")).alias("entries"),
    )


def cleaning_funnel(
    polls: DataFrame, rides: DataFrame, parks: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count each file's polls by the first cleaning rule they fail, or as `kept` if they pass every rule."""
    localized_polls = localize(
        with_listed_flag(polls, rides, "id"), parks, "last_updated_api"
    )
    verdict_expr = f"""
        CASE WHEN NOT listed THEN 'unlisted_ride'
             WHEN last_updated_api IS NULL THEN 'no_time'
             WHEN calendar_verdict IS NOT NULL THEN calendar_verdict
             WHEN wait_time IS NULL THEN 'no_wait'
             WHEN wait_time < 0 THEN 'negative_wait'
             WHEN wait_time > {MAX_WAIT} THEN 'outlier'
             ELSE 'kept' END AS verdict
    """
    checked_polls = with_calendar_verdict(localized_polls, calendar)
    return checked_polls.groupBy("file_path", expr(verdict_expr)).agg(
        count("*").alias("row_count")
    )


def compute_feed_staleness(polls: DataFrame, stale_seconds: int = 900) -> DataFrame:
    """Summarize the lag in seconds between feed update time and poll time, per park and UTC date.

    A high `stale` count indicates a stalled feed; a high `ahead` count indicates clock skew.
    """
    day_key = ["park_id", "utc_date"]
    lag_counts = (
        drop_incomplete(polls, "collected_at", "last_updated_api")
        .withColumn("utc_date", utc_date("collected_at"))
        .groupBy(
            *day_key,
            expr("unix_seconds(collected_at) - unix_seconds(last_updated_api) AS lag"),
        )
        .agg(count("*").alias("seen"))
    )
    # Compute the exact median from cumulative counts of distinct lags; unlike `median`, this can spill to disk.
    running_window = Window.partitionBy(*day_key).orderBy("lag")
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = lag_counts.withColumns(
        {
            "reached": F.sum("seen").over(running_window),
            "total": F.sum("seen").over(day_window),
        }
    )
    lower_median = "min(lag) FILTER (WHERE 2 * reached >= total)"
    upper_median = "min(lag) FILTER (WHERE 2 * reached > total)"
    return cumulative_counts.groupBy(*day_key).agg(
        F.sum("seen").alias("readings"),
        expr(f"sum(if(lag > {stale_seconds:d}, seen, 0)) AS stale"),
        expr("sum(if(lag < 0, seen, 0)) AS ahead"),
        expr(f"({lower_median} + {upper_median}) / 2 AS median_lag"),
        F.max("lag").alias("max_lag"),
    )


def source_overlap(**sources: DataFrame) -> DataFrame:
    """Count overlapping ride-minutes and wait time mismatches per park and pair of adapted `sources`.

    Pass the sources in order of precedence; `winner` is the source whose reading is kept.
    """
    source_names = list(sources)
    readings = drop_incomplete(
        union_sources(*sources.values()), "id", "local_date", "time_of_day"
    )
    first_reading_exprs = [
        expr(
            f"min(struct(file_path, line_no, wait_time)) FILTER (WHERE source_rank = {rank}) AS first_{rank}"
        )
        for rank in range(len(source_names))
    ]
    ride_minutes = readings.groupBy(
        "park_id", "id", "local_date", whole("time_of_day", MINUTE).alias("minute")
    ).agg(*first_reading_exprs)
    comparisons = [
        struct(
            lit(source_names[preferred_rank]).alias("winner"),
            lit(source_names[other_rank]).alias("loser"),
            expr(f"first_{preferred_rank} AS kept"),
            expr(f"first_{other_rank} AS displaced"),
        )
        for preferred_rank, other_rank in combinations(range(len(source_names)), 2)
    ]
    overlaps = drop_incomplete(
        ride_minutes.select("park_id", inline(array(*comparisons))), "kept", "displaced"
    )
    return overlaps.groupBy("park_id", "winner", "loser").agg(
        count("*").alias("shared"),
        expr("count_if(NOT kept.wait_time <=> displaced.wait_time) AS disagree"),
        expr("avg(abs(double(kept.wait_time) - displaced.wait_time)) AS mean_gap"),
    )

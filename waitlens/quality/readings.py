"""Data quality checks for missing, duplicate and anomalous readings in the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    lead,
    trunc,
    unix_seconds,
    xxhash64,
)

from waitlens.functions.clock import HOUR, MINUTE, shift_fixed_offset, utc_date
from waitlens.functions.waits import derive_open_flag, is_running
from waitlens.operators.dedupe import anti_join_loaded, union_sources, with_reading_key
from waitlens.operators.filters import drop_incomplete, filter_positive_wait
from waitlens.operators.footprint import BatchFootprint
from waitlens.operators.local_time import localize
from waitlens.operators.series import with_lag_and_lead
from waitlens.rules import MAX_WAIT


def compare_open_flag_policies(observations: DataFrame) -> DataFrame:
    """Count each ride's open readings under every open-flag policy used by the cleaning jobs and views."""
    policies = {
        "by_flag": col("is_open"),
        "by_zero_closes": derive_open_flag("zero_closes"),
        "by_positive_wait": derive_open_flag("from_wait"),
        "by_non_negative": derive_open_flag("non_negative"),
        "by_flag_and_wait": is_running(),
    }
    by_ride = drop_incomplete(observations, "park_id", "ride_id").groupBy(
        "park_id", "ride_id"
    )
    return by_ride.agg(
        count("*").alias("readings"),
        *[count_if(cond).alias(name) for name, cond in policies.items()],
    )


def find_unloaded_polls(polls: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the backed-up polls whose key (park, ride, UTC second) is missing from the fact table."""
    valid_polls = drop_incomplete(polls, "id", "collected_at")
    incoming = valid_polls.withColumnsRenamed(
        {"id": "ride_id", "collected_at": "timestamp_utc"}
    )
    existing = BatchFootprint.of(incoming, "timestamp_utc").restrict(
        observations, "timestamp_utc"
    )
    missing = with_reading_key(anti_join_loaded(incoming, existing))
    return missing.selectExpr(
        "file_path", "line_no", "park_id", "ride_id AS id", "second_utc", "wait_time"
    )


def local_time_audit(readings: DataFrame, offset_hours: int = -3) -> DataFrame:
    """Count readings per park and day whose actual time zone disagrees with a fixed offset or the stored zone."""
    shifted_date = utc_date(shift_fixed_offset("timestamp_utc", offset_hours))
    return readings.groupBy("park_id", "local_date").agg(
        count("*").alias("readings"),
        expr(f"int(min(utc_offset) div {MINUTE}) AS min_offset"),
        expr(f"int(max(utc_offset) div {MINUTE}) AS max_offset"),
        count_if(col("utc_offset") != offset_hours * HOUR).alias("wrong_clock"),
        count_if(col("local_date") != shifted_date).alias("wrong_date"),
        expr("count_if(NOT timezone <=> zone) AS wrong_zone"),
    )


def find_collection_gaps(
    readings: DataFrame, polls: DataFrame, parks: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each park's missing date ranges, with their open-day counts and poll backup coverage."""
    backup = localize(drop_incomplete(polls, "collected_at"), parks, "collected_at")
    combined = union_sources(
        readings.select("park_id", "local_date"),
        backup.select("park_id", "local_date"),
        calendar.filter("park_open AND cal_date IS NOT NULL").selectExpr(
            "park_id", "cal_date AS local_date"
        ),
    )
    daily_coverage = combined.groupBy("park_id", "local_date").agg(
        expr("bool_or(source_rank = 0) AS covered"),
        expr("count_if(source_rank = 1) AS backed_up"),
        expr("bool_or(source_rank = 2) AS open"),
    )
    # Gaps and islands: group each day by the latest covered date on or before it.
    date_window = Window.partitionBy("park_id").orderBy("local_date")
    intervals = (
        daily_coverage.withColumn(
            "last_covered",
            F.max(expr("if(covered, local_date, NULL)")).over(date_window),
        )
        .filter("last_covered IS NOT NULL")
        .groupBy("park_id", "last_covered")
        .agg(
            expr("count_if(open AND NOT covered) AS open_days"),
            expr("sum(if(covered, 0, backed_up)) AS backup_rows"),
            expr("count_if(backed_up > 0 AND NOT covered) AS backup_days"),
        )
    )
    next_covered = lead("last_covered").over(
        Window.partitionBy("park_id").orderBy("last_covered")
    )
    gaps = intervals.withColumn("next_covered", next_covered).selectExpr(
        "park_id",
        "date_add(last_covered, 1) AS gap_start",
        "date_sub(next_covered, 1) AS gap_end",
        "datediff(next_covered, last_covered) - 1 AS missing_days",
        "open_days",
        "backup_rows",
        "backup_days",
    )
    return gaps.filter("missing_days > 0")


def wait_spikes(
    observations: DataFrame, min_jump: int = 60, max_gap_minutes: int = 30
) -> DataFrame:
    """Find likely data entry errors: waits at least `min_jump` minutes above both the previous and next wait.

    Both neighbours must be within `max_gap_minutes`. `over_limit` flags spikes that also exceed `MAX_WAIT`.
    """
    valid_readings = drop_incomplete(
        filter_positive_wait(observations), "park_id", "ride_id", "timestamp_utc"
    )
    waits = valid_readings.groupBy("park_id", "ride_id", "timestamp_utc").agg(
        F.max("wait_time").alias("wait_time")
    )
    windowed = with_lag_and_lead(
        waits,
        ["park_id", "ride_id"],
        "timestamp_utc",
        "wait_time",
        max_gap_minutes * MINUTE,
    )
    spikes = windowed.filter(
        f"wait_time - previous_value >= {min_jump:d} AND wait_time - next_value >= {min_jump:d}"
    )
    return spikes.selectExpr(
        *waits.columns,
        "previous_value AS previous_wait",
        "next_value AS next_wait",
        f"wait_time > {MAX_WAIT} AS over_limit",
    )


def estimate_distinct_readings(
    observations: DataFrame, precision: int = 14
) -> DataFrame:
    """Return row counts and approximate distinct reading counts per park, by UTC month and for `all` months.

    A row count far above the distinct count indicates a duplicate load. The estimate uses mergeable HyperLogLog
    sketches with 2 ** `precision` registers; the default has a standard error below 1%.
    """
    keyed = drop_incomplete(observations, "park_id", "ride_id", "timestamp_utc").select(
        "park_id",
        trunc(utc_date("timestamp_utc"), "month").alias("month"),
        xxhash64("ride_id", unix_seconds("timestamp_utc")).alias("key"),
    )
    monthly_sketches = keyed.groupBy("park_id", "month").agg(
        count("*").alias("size"), hll_sketch_agg("key", precision).alias("sketch")
    )
    period_sketches = monthly_sketches.withColumn(
        "period", expr("explode(array(left(string(month), 7), 'all'))")
    )
    return period_sketches.groupBy("park_id", "period").agg(
        F.sum("size").alias("row_count"),
        expr(
            "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(size)) AS distinct_keys"
        ),
    )

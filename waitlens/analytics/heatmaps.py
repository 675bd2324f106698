"""Intraday heatmaps and wait curves. `readings` are localized observations; see `localize_observations`.

Unlike the profiles, these views include waits of 0, because they indicate ride downtime.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import gcd

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    expr,
    row_number,
    transform,
    try_divide,
)

from waitlens.functions.clock import (
    MINUTE,
    format_time_of_day,
    floor_to,
    two_digits,
    make_local_time,
    whole,
)
from waitlens.functions.waits import (
    is_stopped,
    mask_downtime,
    round_wait,
    scale_position,
)
from waitlens.operators.aliases import with_display_name
from waitlens.operators.filters import (
    drop_incomplete,
    filter_local_day,
    filter_local_hours,
    filter_utc_days,
)
from waitlens.rules import CHART_HOURS, HEATMAP_SCALE
from waitlens.scratch import materialize

HEATMAP_WIDTHS = (15, 30, 60)


def _prepare_chart_readings(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    return with_display_name(filter_local_hours(readings), aliases)


def _validate_bucket_widths(*widths: int) -> None:
    if not widths or any(width < 1 or 60 % width for width in widths):
        raise ValueError(f"bucket widths must divide an hour: {widths}")


def day_heatmap(
    readings: DataFrame, aliases: DataFrame, widths: Sequence[int] = HEATMAP_WIDTHS
) -> DataFrame:
    """Compute the heatmap cells of every day for each bucket width, given in minutes.

    A cell whose rounded mean wait is null or at most 0 is `stopped`; others have a `heat` from 0 to 1.
    """
    sums_df = readings.selectExpr(
        "*", "wait_time AS wait_sum", "int(wait_time IS NOT NULL) AS wait_count"
    )
    return heatmap_from_sums(sums_df, aliases, widths)


def _bucket_totals_sql(start: int, width: int, slot_minutes: int) -> str:
    """Build the SQL that aggregates one bucket of an hour from the `slot_minutes` slots shared by all widths."""
    slots = range(start // slot_minutes, (start + width) // slot_minutes)
    totals = [
        f"ifnull(sum(wait_sum) FILTER (WHERE slot = {slot}), 0)" for slot in slots
    ]
    counts = [f"sum(wait_count) FILTER (WHERE slot = {slot})" for slot in slots]
    return f"""struct(
        {width} AS bucket_minutes,
        ':{start:02d}' AS start,
        {" + ".join(totals)} AS total,
        {" + ".join(f"ifnull({count}, 0)" for count in counts)} AS waits,
        coalesce({", ".join(counts)}) IS NOT NULL AS seen
    )"""


def heatmap_from_sums(
    sums_df: DataFrame, aliases: DataFrame, widths: Sequence[int] = HEATMAP_WIDTHS
) -> DataFrame:
    """Compute `day_heatmap` from pre-aggregated rows with `wait_sum` and `wait_count` columns.

    No bucket crosses an hour boundary, so a single aggregation by hour covers all widths.
    """
    _validate_bucket_widths(*widths)
    slot_minutes = gcd(*widths)
    buckets_sql = ", ".join(
        _bucket_totals_sql(start, width, slot_minutes)
        for width in widths
        for start in range(0, 60, width)
    )
    hourly_df = (
        _prepare_chart_readings(sums_df, aliases)
        .withColumn(
            "slot", whole("time_of_day", slot_minutes * MINUTE) % (60 // slot_minutes)
        )
        .groupBy("park_id", "local_date", "name", "local_hour")
        .agg(
            expr(f"array({buckets_sql}) AS buckets"),
            two_digits("local_hour").alias("hour"),
        )
    )
    cells_df = (
        hourly_df.selectExpr("*", "inline(buckets)")
        .filter("seen")
        .withColumn("wait", round_wait(try_divide("total", "waits")))
    )
    return cells_df.select(
        "park_id",
        "local_date",
        "bucket_minutes",
        "name",
        concat("hour", "start").alias("bucket"),
        "wait",
        is_stopped("wait").alias("stopped"),
        scale_position(mask_downtime("wait"), *HEATMAP_SCALE).alias("heat"),
    )


def _group_by_ride_day(
    readings: DataFrame, aliases: DataFrame, width: int
) -> tuple[GroupedData, range]:
    """Group readings within chart hours by ride and day. Also return the bucket start minutes, indexed by `slot`."""
    _validate_bucket_widths(width)
    bucket_starts = range(CHART_HOURS[0] * 60, (CHART_HOURS[1] + 1) * 60, width)
    bucketed_df = _prepare_chart_readings(readings, aliases).withColumn(
        "slot", whole(whole("time_of_day", MINUTE) - bucket_starts[0], width)
    )
    return bucketed_df.groupBy("park_id", "local_date", "name"), bucket_starts


def heatmap_by_ride(
    readings: DataFrame, aliases: DataFrame, width: int = 60
) -> DataFrame:
    """Pivot each day's heatmap to one row per ride and one column per bucket of `width` minutes.

    Columns are named by bucket start time, such as `h08` and `h08_30`. Downtime is null.
    """
    by_ride_day, bucket_starts = _group_by_ride_day(readings, aliases, width)
    col_names = [
        f"h{start // 60:02d}_{start % 60:02d}".removesuffix("_00")
        for start in bucket_starts
    ]
    mean_cols = [
        expr(f"avg(wait_time) FILTER (WHERE slot = {slot}) AS {name}")
        for slot, name in enumerate(col_names)
    ]
    position = row_number().over(
        Window.partitionBy("park_id", "local_date").orderBy("name")
    )
    pivoted_df = by_ride_day.agg(*mean_cols).withColumn("position", position)
    cell_cols = [mask_downtime(round_wait(name)).alias(name) for name in col_names]
    return pivoted_df.select("park_id", "local_date", "name", "position", *cell_cols)


def heatmap_by_time(
    readings: DataFrame, aliases: DataFrame, width: int = 30
) -> DataFrame:
    """Transpose each day's heatmap for narrow screens, with one row per bucket of `width` minutes.

    `names` lists the rides observed that day and `waits` holds their waits in the same order. Downtime is null.
    """
    by_ride_day, bucket_starts = _group_by_ride_day(
        drop_incomplete(readings, "ride_name"), aliases, width
    )
    means_sql = ", ".join(
        f"avg(wait_time) FILTER (WHERE slot = {slot})"
        for slot in range(len(bucket_starts))
    )
    has_data_sql = ", ".join(
        f"bool_or(slot = {slot})" for slot in range(len(bucket_starts))
    )
    cells = transform("means", lambda mean: mask_downtime(round_wait(mean)))
    means_df = by_ride_day.agg(
        expr(f"array({means_sql}) AS means"), expr(f"array({has_data_sql}) AS seen")
    )
    ride_cells_df = means_df.withColumn("cells", cells)
    days_df = ride_cells_df.groupBy("park_id", "local_date").agg(
        expr("sort_array(collect_list(struct(name, cells, seen))) AS rides")
    )
    transpose_sql = f"""
        transform(sequence({bucket_starts[0]}L, {bucket_starts[-1]}L, {width}L), (minute, slot) -> struct(
            minute * {MINUTE} AS start,
            exists(rides, ride -> ride.seen[slot]) AS seen,
            transform(rides, ride -> ride.cells[slot]) AS waits
        ))
    """
    buckets_df = (
        days_df.withColumn("names", col("rides.name"))
        .selectExpr("*", f"inline({transpose_sql})")
        .filter("seen")
    )
    label = format_time_of_day("start", seconds=False).alias("bucket")
    return buckets_df.select("park_id", "local_date", label, "names", "waits")


def intraday_curve(readings: DataFrame, /, **extra_aggs: Column) -> DataFrame:
    """Compute the mean wait across all rides, plus any `extra_aggs`, per park and local minute with a reading."""
    by_minute = readings.groupBy(
        "park_id", "local_date", floor_to("time_of_day", MINUTE).alias("local_minute")
    )
    curve_df = by_minute.agg(
        avg("wait_time").alias("mean_wait"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    return curve_df.withColumn(
        "local_minute", format_time_of_day("local_minute", seconds=False)
    )


def _filter_latest_day(readings: DataFrame) -> DataFrame:
    latest_dates_df = materialize(
        readings.groupBy("park_id").agg(F.max("local_date").alias("local_date")),
        "newest-days",
    )
    # UTC offsets are under 24 hours, so the UTC date is within one day of the local date.
    utc_dates_df = latest_dates_df.selectExpr(
        "explode(sequence(local_date - 1, local_date + 1))"
    )
    return filter_utc_days(readings, "timestamp_utc", utc_dates_df).join(
        latest_dates_df, ["park_id", "local_date"], "left_semi"
    )


def day_readings(
    readings: DataFrame, park_id: int | None = None, day: date | None = None
) -> DataFrame:
    """Return the readings of one local day, for one park or all parks. Defaults to each park's latest day."""
    if park_id is not None:
        readings = readings.filter(col("park_id") == park_id)
    day_df = (
        _filter_latest_day(readings) if day is None else filter_local_day(readings, day)
    )
    local_time = make_local_time("local_date", "time_of_day").alias("local_time")
    return day_df.select(
        "park_id",
        "ride_id",
        "ride_name",
        "wait_time",
        "is_open",
        "timestamp_utc",
        local_time,
    )

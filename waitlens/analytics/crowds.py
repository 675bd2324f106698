"""Daily crowd metrics.

`daily_df` is the output of `daily_waits`. It has one row per park and date, so the size of a per-park
window partition is bounded by the number of days, regardless of how many readings the park has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    expr,
    get,
    lit,
    percentile,
    row_number,
    unix_date,
    when,
)

from waitlens.functions.dates import calendar_attributes, iso_weekday, monday_week
from waitlens.functions.waits import Rounding, crowd_level, round_wait, scale_position
from waitlens.operators.adapters import with_curated_date
from waitlens.operators.filters import filter_local_hours, filter_positive_wait
from waitlens.operators.opening_hours import filter_open_days
from waitlens.operators.rides import filter_allowed_rides, filter_rides
from waitlens.rules import (
    ABOVE_TYPICAL,
    BELOW_TYPICAL,
    DAILY_WAIT_SCALE,
    QUIET_DAY_WAIT,
)


def daily_waits(readings: DataFrame, rounding: Rounding = "half_up") -> DataFrame:
    """Return the mean positive `wait`, in whole minutes, and the `readings` count per park and `local_date`."""
    by_day = filter_positive_wait(readings).groupBy("park_id", "local_date")
    means_df = by_day.agg(avg("wait_time").alias("wait"), count("*").alias("readings"))
    return means_df.withColumn("wait", round_wait("wait", rounding))


def curated_daily_waits(curated_df: DataFrame) -> DataFrame:
    """Compute `daily_waits` for curated rows with a valid date. The yearly calendars round half to even."""
    return daily_waits(
        with_curated_date(curated_df).filter("local_date IS NOT NULL"), "half_even"
    )


def open_day_waits(
    readings: DataFrame, rides: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute `daily_waits` for curated parks, using only listed rides and days the calendar marks as open.

    Shows and spurious readings from closed days would otherwise appear in the crowd calendar.
    """
    return filter_open_days(daily_waits(filter_rides(readings, rides)), calendar)


def daily_average(daily_df: DataFrame) -> DataFrame:
    """Add the date attributes used to lay out the crowd calendar."""
    return daily_df.withColumns(calendar_attributes("local_date"))


def filter_period(
    daily_df: DataFrame, year: int, month: int | None = None, fallback: bool = True
) -> DataFrame:
    """Filter to one year, or one month of it, and add a `fell_back` flag.

    With `fallback`, a park with no data in `year` uses its latest year instead.
    """
    park_window = Window.partitionBy("park_id")
    row_year = F.year("local_date")
    fell_back = lit(fallback) & ~bool_or(row_year == year).over(park_window)
    flagged_df = daily_df.withColumns(
        {"fell_back": fell_back, "latest_year": F.max(row_year).over(park_window)}
    )
    year_df = flagged_df.filter(
        row_year == when(col("fell_back"), col("latest_year")).otherwise(year)
    )
    return (
        year_df if month is None else year_df.filter(F.month("local_date") == month)
    ).drop("latest_year")


def crowd_levels(daily_df: DataFrame, year: int) -> DataFrame:
    """Map each day of `year` to a position and a named crowd level on the fixed scale shared by all parks."""
    return filter_period(daily_df, year).select(
        "park_id",
        "local_date",
        "wait",
        scale_position("wait", *DAILY_WAIT_SCALE).alias("scale_position"),
        crowd_level("wait").alias("level"),
        "fell_back",
    )


def with_crowd_percentiles(
    daily_df: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Add exact interpolated percentiles of each park's daily waits, one column per key of `percentiles`."""
    fractions = [percent / 100 for percent in percentiles.values()]
    values = percentile("wait", fractions).over(Window.partitionBy("park_id"))
    # An integer percentile of integer waits is a multiple of 0.01. Rounding removes the floating-point error
    # that could make a wait equal to a percentile compare as greater.
    columns = {
        name: F.round(get("percentiles", index), 2)
        for index, name in enumerate(percentiles)
    }
    return (
        daily_df.withColumn("percentiles", values)
        .withColumns(columns)
        .drop("percentiles")
    )


def crowd_score(daily_df: DataFrame) -> DataFrame:
    """Score each day relative to its park's history.

    `score` ranges from 0 at the 5th percentile to 1 at the 95th. Days above that are `extreme` and have a null
    score. `highlight` flags days above the 90th percentile or below `QUIET_DAY_WAIT`.
    """
    is_extreme = expr("wait > p95")
    return with_crowd_percentiles(daily_df, {"p5": 5, "p90": 90, "p95": 95}).select(
        "park_id",
        "local_date",
        monday_week("local_date").alias("week"),
        iso_weekday("local_date").alias("weekday"),
        "wait",
        "p5",
        "p90",
        "p95",
        when(~is_extreme, scale_position("wait", col("p5"), col("p95"))).alias("score"),
        is_extreme.alias("extreme"),
        expr(f"wait > p90 OR wait < {QUIET_DAY_WAIT} AS highlight"),
    )


def quartile_calendar(readings: DataFrame, rides: DataFrame) -> DataFrame:
    """Assign each day a `band` from 1 to 4 by its park's quartiles. Curated parks include only listed rides."""
    daily_df = daily_waits(filter_allowed_rides(readings, rides)).drop("readings")
    quartiles_df = with_crowd_percentiles(daily_df, {"q1": 25, "q2": 50, "q3": 75})
    return quartiles_df.selectExpr(
        "*", "1 + int(wait > q1) + int(wait > q2) + int(wait > q3) AS band"
    )


def weekday_seasonality(daily_df: DataFrame) -> DataFrame:
    """Rank each park's month and weekday combinations from quietest to busiest, across all years."""
    stats_df = daily_df.groupBy(
        "park_id",
        F.month("local_date").alias("month"),
        iso_weekday("local_date").alias("weekday"),
    ).agg(
        count("*").alias("day_count"),
        avg("wait").alias("mean_wait"),
        F.sum("wait").alias("total"),
    )
    park_window = Window.partitionBy("park_id")
    park_mean = F.sum("total").over(park_window) / F.sum("day_count").over(park_window)
    return stats_df.withColumns(
        {
            "relative_wait": col("mean_wait") / park_mean,
            "quiet_rank": row_number().over(
                park_window.orderBy("mean_wait", "month", "weekday")
            ),
        }
    ).drop("total")


def crowd_trend(daily_df: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 28-day mean waits, and the wait on the same weekday 52 weeks earlier.

    The windows use range frames over calendar days, so gaps in the data do not extend them.
    """
    day_window = Window.partitionBy("park_id").orderBy("day_number")
    window_7d = day_window.rangeBetween(-6, 0)
    window_28d = day_window.rangeBetween(-27, 0)
    trailing_df = daily_df.withColumn("day_number", unix_date("local_date")).select(
        "park_id",
        "local_date",
        "wait",
        avg("wait").over(window_7d).alias("mean_7d"),
        avg("wait").over(window_28d).alias("mean_28d"),
        count("wait").over(window_28d).alias("days_28d"),
        F.max("wait").over(day_window.rangeBetween(-364, -364)).alias("last_year_wait"),
    )
    return trailing_df.withColumn("year_ratio", expr("wait / last_year_wait"))


def day_vs_typical(readings: DataFrame) -> DataFrame:
    """Label each hour of each day as above or below the park's mean wait for that hour on earlier days."""
    hourly_df = (
        filter_local_hours(filter_positive_wait(readings))
        .groupBy("park_id", "local_date", "local_hour")
        .agg(F.sum("wait_time").alias("total"), count("*").alias("readings"))
    )
    hour_window = Window.partitionBy("park_id", "local_hour").orderBy("local_date")
    prior_days_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    comparison_df = hourly_df.withColumns(
        {
            "mean_wait": expr("total / readings"),
            "typical_wait": F.sum("total").over(prior_days_window)
            / F.sum("readings").over(prior_days_window),
        }
    )
    is_above = expr("mean_wait > typical_wait")
    is_below = expr("mean_wait < typical_wait")
    trend = when(is_above, ABOVE_TYPICAL).when(is_below, BELOW_TYPICAL)
    return comparison_df.withColumn("trend", trend).drop("total", "readings")

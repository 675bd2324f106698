"""Serve dashboard queries from the fact table, reading only the requested parks and days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from waitlens.analytics.crowds import daily_average, daily_waits
from waitlens.analytics.heatmaps import HEATMAP_WIDTHS, day_heatmap, intraday_curve
from waitlens.analytics.profiles import hourly_profile
from waitlens.functions.clock import utc_date
from waitlens.functions.waits import mask_downtime
from waitlens.operators.filters import filter_local_day, filter_utc_days
from waitlens.operators.footprint import BatchFootprint
from waitlens.operators.local_time import localize_observations
from waitlens.sources.facts import FactTable
from waitlens.sources.tables import Dimensions

_PARK_DAY_KEY = ["park_id", "local_date"]
_REQUEST_KEY = [*_PARK_DAY_KEY, "bucket_minutes"]


def _combine_charts(curve_df: DataFrame, heatmap_df: DataFrame) -> DataFrame:
    """Union the curve points and heatmap cells. Heatmap cells that mark downtime get a null wait."""
    points_df = curve_df.selectExpr(
        *_REQUEST_KEY,
        "'curve' AS chart",
        "string(NULL) AS name",
        "local_minute AS time_label",
        "mean_wait AS wait",
    )
    cells_df = heatmap_df.select(
        *_REQUEST_KEY,
        lit("heatmap"),
        "name",
        "bucket",
        mask_downtime("wait").cast("double"),
    )
    return points_df.union(cells_df)


def _read_index(table: FactTable, park_id: int | None) -> DataFrame:
    index_df = table.park_index()
    return index_df if park_id is None else index_df.filter(col("park_id") == park_id)


def read_recent_readings(table: FactTable, park_id: int | None = None) -> DataFrame:
    """Read the last three UTC days of one park, or of each park. They cover its latest local day in any time zone.

    The days come from the table's index, so earlier days are never read, no matter how stale a park's data is.
    """
    latest_day = utc_date("newest_reading")
    days_df = _read_index(table, park_id).select(
        "park_id", explode(sequence(latest_day - 2, latest_day)).alias("utc_day")
    )
    footprint = BatchFootprint.of(days_df, "utc_day")
    readings_df = filter_utc_days(
        table.read(footprint), "timestamp_utc", days_df.select("utc_day")
    )
    return (
        readings_df
        if park_id is None
        else readings_df.filter(col("park_id") == park_id)
    )


def today_curve(
    table: FactTable, parks: DataFrame, park_id: int | None = None
) -> DataFrame:
    """Return the `intraday_curve` for the latest local date of one park, or of each park, regardless of today's date.

    `readings` counts the rows per minute, including those with a null wait. `stored_rows` counts the park's
    timestamped rows across all dates.
    """
    table = table.pinned()
    curve_df = intraday_curve(
        localize_observations(read_recent_readings(table, park_id), parks),
        readings=count("*"),
    )
    is_newest = col("local_date") == F.max("local_date").over(
        Window.partitionBy("park_id")
    )
    latest_curve_df = (
        curve_df.withColumn("is_newest", is_newest)
        .filter("is_newest")
        .drop("is_newest")
    )
    return latest_curve_df.join(
        _read_index(table, park_id).drop("newest_reading"), "park_id"
    )


def park_day_charts(
    table: FactTable,
    dimensions: Dimensions,
    park_id: int,
    day: date | None = None,
    width: int = 60,
) -> DataFrame:
    """Return one park's curve and heatmap (with `width`-minute buckets) for a local `day`, by default its latest.

    The result is empty for a day without readings.
    """
    if day is None:
        last_reading_df = _read_index(table, park_id).withColumnRenamed(
            "newest_reading", "timestamp_utc"
        )
        day = (
            localize_observations(last_reading_df, dimensions.parks)
            .agg(F.max("local_date"))
            .first()[0]
            or date.today()
        )
    readings_df = filter_local_day(
        localize_observations(table.scan(park_id, day), dimensions.parks), day
    )
    curve_df = intraday_curve(readings_df).withColumn("bucket_minutes", lit(width))
    return _combine_charts(
        curve_df, day_heatmap(readings_df, dimensions.aliases, [width])
    )


def park_days(
    table: FactTable, dimensions: Dimensions, requests_df: DataFrame
) -> DataFrame:
    """Compute `park_day_charts` in one job for every `park_id`, `local_date` and `bucket_minutes` (15, 30 or 60)."""
    requests_df = requests_df.select(*_REQUEST_KEY).distinct()
    utc_days_df = requests_df.selectExpr(
        "park_id", "explode(sequence(local_date - 1, local_date + 1)) AS utc_day"
    )
    localized_df = localize_observations(
        table.read(BatchFootprint.of(utc_days_df, "utc_day")), dimensions.parks
    )
    readings_df = localized_df.join(requests_df, _PARK_DAY_KEY, "left_semi")
    heatmap_df = day_heatmap(readings_df, dimensions.aliases, HEATMAP_WIDTHS).join(
        requests_df, _REQUEST_KEY, "left_semi"
    )
    return _combine_charts(
        intraday_curve(readings_df).join(requests_df, _PARK_DAY_KEY), heatmap_df
    )


def park_profile(table: FactTable, dimensions: Dimensions, park_id: int) -> DataFrame:
    """Return one park's `hourly_profile` over its full history."""
    return hourly_profile(
        localize_observations(table.scan(park_id), dimensions.parks), dimensions.aliases
    )


def park_calendar(table: FactTable, dimensions: Dimensions, park_id: int) -> DataFrame:
    """Return one park's `daily_average` over its full history."""
    return daily_average(
        daily_waits(localize_observations(table.scan(park_id), dimensions.parks))
    )

"""Option lists for the dashboard's pickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, when, year

from waitlens.operators.aliases import with_display_name
from waitlens.operators.filters import filter_positive_wait
from waitlens.operators.local_time import enrich_timezone
from waitlens.rules import CHART_HOURS


def list_parks(observations: DataFrame, parks: DataFrame) -> DataFrame:
    """Return each distinct park id and stored name, with its time zone and `position` in the picker."""
    park_names = (
        observations.filter("park_id IS NOT NULL")
        .select("park_id", "park_name")
        .distinct()
    )
    # The picker needs a global order. An unpartitioned window is safe with only one row per park name.
    position = row_number().over(Window.orderBy("park_name", "park_id"))
    return (
        enrich_timezone(park_names, parks)
        .withColumnRenamed("zone", "timezone")
        .withColumn("position", position)
    )


def selector_values(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each park's crowd calendar years and hourly profile rides, with their sort `position`."""
    charted_ride_name = when(col("local_hour").between(*CHART_HOURS), col("ride_name"))
    ride_years = filter_positive_wait(readings).select(
        "park_id",
        year("local_date").alias("year"),
        charted_ride_name.alias("ride_name"),
    )
    named_ride_years = with_display_name(ride_years.distinct(), aliases)
    options = named_ride_years.selectExpr(
        "park_id", "stack(2, 'year', string(year), 'ride', name) AS (kind, value)"
    )
    position = row_number().over(Window.partitionBy("park_id", "kind").orderBy("value"))
    return (
        options.filter("value IS NOT NULL").distinct().withColumn("position", position)
    )

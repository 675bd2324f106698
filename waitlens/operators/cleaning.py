"""Cleaning rules for polls, shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waitlens.functions.waits import derive_open_flag
from waitlens.operators.filters import drop_incomplete, filter_wait_range
from waitlens.operators.local_time import localize
from waitlens.operators.opening_hours import filter_operating_hours


def filter_valid_polls(polls: DataFrame, parks: DataFrame) -> DataFrame:
    """Keep polls with an in-range wait and an API update time, localized by that time. A wait of 0 means closed."""
    valid_polls = drop_incomplete(filter_wait_range(polls), "last_updated_api")
    return localize(
        valid_polls.withColumn("is_open", derive_open_flag("zero_closes")),
        parks,
        "last_updated_api",
    )


def clean_polls(polls: DataFrame, parks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Apply `filter_valid_polls` and keep the polls taken during their park's operating hours."""
    return filter_operating_hours(filter_valid_polls(polls, parks), calendar)

"""Row filters on wait time, local time and completeness."""

from __future__ import annotations

from datetime import date, datetime
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    to_date,
    unix_date,
)

from waitlens.functions.clock import DAY, shift_timestamp, to_local_time, utc_midnight
from waitlens.rules import CHART_HOURS, MAX_WAIT


def drop_incomplete(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_wait_range(
    df: DataFrame, low: int | None = 0, high: int = MAX_WAIT
) -> DataFrame:
    """Keep non-null waits from `low` to `high` inclusive. `low=None` keeps negative waits."""
    wait = col("wait_time")
    return df.filter(wait <= high if low is None else wait.between(low, high))


def filter_positive_wait(df: DataFrame) -> DataFrame:
    """Keep readings with a positive wait, so that closed rides don't lower the mean. The open flag is ignored."""
    return df.filter("wait_time > 0")


def filter_local_hours(
    readings: DataFrame, hours: tuple[int, int] = CHART_HOURS
) -> DataFrame:
    """Keep localized readings within an inclusive hour range: (8, 22) covers 08:00:00 through 22:59:59."""
    return readings.filter(col("local_hour").between(*hours))


def filter_local_day(readings: DataFrame, local_date: date) -> DataFrame:
    """Keep localized readings for one local date, including 23- and 25-hour DST days.

    The local date predicate can't be pushed down to the scan, so a UTC range covering the date in every
    time zone is added for pushdown.
    """
    midnight = utc_midnight(lit(local_date))
    in_utc_range = col("timestamp_utc").between(
        shift_timestamp(midnight, -DAY), shift_timestamp(midnight, 2 * DAY)
    )
    return readings.filter(in_utc_range & (col("local_date") == local_date))


def filter_utc_days(
    df: DataFrame, timestamp_col: str, dates_df: DataFrame
) -> DataFrame:
    """Keep rows whose `timestamp_col` falls on one of the UTC dates in the single-column `dates_df`.

    Consecutive dates are merged into range predicates that are pushed down, so the scan skips the gaps between them,
    however large. Only distinct dates are collected to the driver, so their number is bounded by the calendar.
    """
    epoch_days = sorted(
        dates_df.agg(collect_set(unix_date(dates_df.columns[0]))).first()[0]
    )
    consecutive_runs = [
        [day for _, day in run]
        for _, run in groupby(enumerate(epoch_days), key=lambda pair: pair[1] - pair[0])
    ]
    to_timestamp_sql = "timestamp_micros({}L)".format
    predicates = [
        f"`{timestamp_col}` >= {to_timestamp_sql(run[0] * DAY)} AND `{timestamp_col}` < {to_timestamp_sql((run[-1] + 1) * DAY)}"
        for run in consecutive_runs
    ]
    return df.filter(" OR ".join(predicates) or "false")


def filter_today(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Keep localized readings from each park's current local date, or its local date at `as_of` if given."""
    now = current_timestamp() if as_of is None else lit(as_of)
    in_utc_range = col("timestamp_utc").between(
        shift_timestamp(now, -2 * DAY), shift_timestamp(now, 2 * DAY)
    )
    return readings.filter(
        in_utc_range & (col("local_date") == to_date(to_local_time(now, "zone")))
    )

"""Pruning of a large table to the rows that an incoming batch can affect."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit, to_date

from waitlens.functions.clock import utc_date, utc_midnight
from waitlens.operators.frames import repartition_if_needed
from waitlens.schemas import TIMESTAMP
from waitlens.scratch import materialize

# Maximum number of park-days to broadcast (a few tens of megabytes). Larger footprints use a shuffle join.
BROADCAST_LIMIT = 1_000_000
_PARK_DAY_KEY = ["park_id", "touched_day"]


def get_row_date(df: DataFrame, time_column: str) -> Column:
    """Return `time_column` unchanged if it is a date, or its UTC date if it is a timestamp."""
    return (
        utc_date(time_column)
        if df.schema[time_column].dataType == TIMESTAMP
        else col(time_column)
    )


@dataclass(frozen=True)
class BatchFootprint:
    """The date range that a batch affects and, unless it applies to all parks, its exact park-days.

    Dates, including the month start dates in `months`, are ISO strings because a mistyped year may be out of
    range for a Python date.
    """

    months: list[str]
    first_day: str | None
    last_day: str | None
    park_days: DataFrame | None = None
    shuffled: bool = False

    @classmethod
    def of(
        cls,
        batch_df: DataFrame,
        time_column: str,
        broadcast_limit: int = BROADCAST_LIMIT,
    ) -> BatchFootprint:
        """Compute the footprint of a batch, reading only its `park_id` and `time_column`."""
        dated_df = batch_df.select(
            "park_id", get_row_date(batch_df, time_column).alias("touched_day")
        )
        park_days = materialize(dated_df.distinct(), "footprint")
        park_day_count, months, first_day, last_day = park_days.selectExpr(
            "count(*)",
            "collect_set(string(trunc(touched_day, 'month')))",
            "string(min(touched_day))",
            "string(max(touched_day))",
        ).first()
        needs_shuffle = park_day_count > broadcast_limit
        return cls(
            sorted(months),
            first_day,
            last_day,
            park_days.hint("merge" if needs_shuffle else "broadcast"),
            needs_shuffle,
        )

    @classmethod
    def around(cls, local_date: date) -> BatchFootprint:
        """Return a footprint covering the UTC dates that `local_date` can overlap in any time zone."""
        first_day = local_date - timedelta(days=1)
        last_day = local_date + timedelta(days=1)
        return cls(
            sorted({str(day.replace(day=1)) for day in (first_day, last_day)}),
            str(first_day),
            str(last_day),
        )

    def sized_for(self, row_count: int) -> BatchFootprint:
        """Return this footprint, repartitioned if needed to restrict `row_count` rows. Assumes no park-day is skewed."""
        return (
            replace(
                self,
                park_days=repartition_if_needed(
                    self.park_days, _PARK_DAY_KEY, row_count
                ),
            )
            if self.shuffled
            else self
        )

    def covers_month(self, month_start_col: str) -> Column:
        """Return a predicate for whether the month starting on the date in `month_start_col` is in the footprint."""
        return col(month_start_col).cast("string").isin(self.months)

    def restrict(self, df: DataFrame, time_column: str) -> DataFrame:
        """Drop rows outside the footprint."""
        if not self.months:
            return df.limit(0)
        start = to_date(lit(self.first_day))
        end = date_add(to_date(lit(self.last_day)), 1)
        if df.schema[time_column].dataType == TIMESTAMP:
            start = utc_midnight(start)
            end = utc_midnight(end)
        in_range_df = df.filter((col(time_column) >= start) & (col(time_column) < end))
        if self.park_days is None:
            return in_range_df
        dated_df = in_range_df.withColumn("touched_day", get_row_date(df, time_column))
        affected_df = dated_df.join(self.park_days, _PARK_DAY_KEY, "left_semi")
        return affected_df.select(*df.columns)

"""Maintain a change log of ride stops and reopenings that handles late-arriving polls.

A late poll can fall between two existing polls and add, move or remove a change. The stream therefore
persists ride states and recomputes changes only for the days that each micro-batch can affect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, explode
from pyspark.sql.streaming import StreamingQuery

from waitlens.functions.clock import MINUTE, shift_timestamp, utc_date
from waitlens.functions.waits import is_running
from waitlens.operators.filters import drop_incomplete
from waitlens.operators.footprint import BatchFootprint
from waitlens.operators.series import with_lag_and_lead
from waitlens.schemas import DATE, BOOLEAN, TIMESTAMP, LONG, STRING, schema
from waitlens.scratch import materialize
from waitlens.sources.loads import AppendOnlyTable, UpsertTable
from waitlens.streaming.runner import Run

# Across a longer gap between polls, the timing and number of state changes are unknown.
MAX_POLL_GAP = 30 * MINUTE

RIDE_STATES = schema(park_id=LONG, id=LONG, collected_at=TIMESTAMP, running=BOOLEAN)
STATUS_CHANGES = schema(
    park_id=LONG, id=LONG, changed_at=TIMESTAMP, previous_at=TIMESTAMP, change=STRING
)

_PARK_DAY_KEYS = ["park_id", "utc_day"]


def state_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Return the table of all observed ride states."""
    return AppendOnlyTable(spark, path, RIDE_STATES, "collected_at")


def change_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of status changes, which is upserted by park and UTC day."""
    return UpsertTable(
        spark, path, schema(STATUS_CHANGES, utc_day=DATE), _PARK_DAY_KEYS
    )


@dataclass(frozen=True)
class StatusLog:
    """The stream's two output tables: observed ride states and the changes between them."""

    states: AppendOnlyTable
    changes: UpsertTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> StatusLog:
        """Open both tables under `path`."""
        return cls(
            state_table(spark, f"{path}/states"), change_table(spark, f"{path}/changes")
        )

    def read(self) -> DataFrame:
        """Read the current status changes."""
        return self.changes.read().select(*STATUS_CHANGES.names)


def _deduplicate_states(states_df: DataFrame) -> DataFrame:
    return states_df.groupBy("park_id", "id", "collected_at").agg(
        bool_or("running").alias("running")
    )


def derive_ride_states(polls_df: DataFrame) -> DataFrame:
    """Drop incomplete polls and derive a `running` flag for each remaining poll."""
    complete_df = drop_incomplete(
        polls_df, "id", "collected_at", "is_open", "wait_time"
    )
    return complete_df.select(
        "park_id", "id", "collected_at", is_running().alias("running")
    )


def detect_status_changes(states_df: DataFrame) -> DataFrame:
    """Detect state transitions in `derive_ride_states` output. On a timestamp tie, running takes precedence."""
    lagged_df = with_lag_and_lead(
        _deduplicate_states(states_df),
        ["park_id", "id"],
        "collected_at",
        "running",
        MAX_POLL_GAP,
    )
    return lagged_df.filter("running != previous_value").selectExpr(
        "park_id",
        "id",
        "collected_at AS changed_at",
        "timestamp_micros(unix_micros(collected_at) - previous_gap) AS previous_at",
        "if(running, 'reopened', 'stopped') AS change",
    )


def track_status_changes(
    polls_df: DataFrame, status_log: StatusLog, config: Run
) -> StreamingQuery:
    """Start a stream that keeps `status_log` equal to `detect_status_changes` over all polls received so far."""

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        status_log.states.append(_deduplicate_states(batch_df), load_name)
        affected_dates = array(
            utc_date("collected_at"),
            utc_date(shift_timestamp("collected_at", MAX_POLL_GAP)),
        )
        affected_days_df = materialize(
            batch_df.select(
                "park_id", explode(affected_dates).alias("utc_day")
            ).distinct(),
            "affected-days",
        )
        lookback_days_df = affected_days_df.selectExpr(
            "park_id", "explode(array(utc_day, date_sub(utc_day, 1))) AS utc_day"
        )
        states_df = status_log.states.read(
            BatchFootprint.of(lookback_days_df, "utc_day")
        )
        changes_df = detect_status_changes(states_df).withColumn(
            "utc_day", utc_date("changed_at")
        )
        status_log.changes.upsert(
            changes_df.join(affected_days_df, _PARK_DAY_KEYS, "left_semi"),
            load_name,
            groups=affected_days_df,
        )

    return config.into(
        status_log.changes,
        derive_ride_states(polls_df),
        process_batch,
        side_tables=[status_log.states],
    )

"""Deduplication within a single input and against previously stored data.

The row to keep is selected with an aggregation rather than a window function. Partial aggregation removes
duplicates before the shuffle, so even a heavily skewed key never overloads a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, struct

from waitlens.functions.clock import MINUTE, SECOND, floor_timestamp
from waitlens.operators.filters import drop_incomplete

READ_ORDER = ("file_path", "line_no")
READING_KEY = ["park_id", "ride_id", "second_utc"]
# Maximum number of incoming keys to broadcast (about 50 MB).
PROBE_LIMIT = 500_000


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union the sources by column name, adding each source's argument position as `source_rank`."""
    ranked_dfs = [
        source.withColumn("source_rank", lit(rank))
        for rank, source in enumerate(sources)
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        ranked_dfs,
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = READ_ORDER
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by` and counting dropped duplicates in `removed`.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    remaining_cols = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    first_row = F.min(struct(*order_by, *remaining_cols))
    deduped_df = df.groupBy(*keys).agg(
        first_row.alias("first"), expr("count(*) - 1 AS removed")
    )
    return deduped_df.select(*keys, "first.*", "removed")


def with_poll_minute(polls: DataFrame) -> DataFrame:
    """Drop polls missing an ID or update time, and add `minute_utc`, the update time truncated to the minute."""
    complete_polls = drop_incomplete(polls, "id", "last_updated_api")
    return complete_polls.withColumn(
        "minute_utc", floor_timestamp("last_updated_api", MINUTE)
    )


def dedupe_per_minute(polls: DataFrame) -> DataFrame:
    """Keep the first poll in read order per park, ride and minute of the API update time.

    Duplicates come from stale feeds and files downloaded twice. The wait time doesn't affect which poll is kept.
    """
    return keep_first(with_poll_minute(polls), ["park_id", "id", "minute_utc"])


def with_reading_key(readings: DataFrame) -> DataFrame:
    """Add `second_utc`, which together with the park and ride identifies a reading."""
    return readings.withColumn("second_utc", floor_timestamp("timestamp_utc", SECOND))


def get_loaded_keys(stored_df: DataFrame) -> DataFrame:
    """Return the distinct (park, ride, UTC second) keys of the stored readings, excluding keys with nulls."""
    complete_df = drop_incomplete(stored_df, "park_id", "ride_id", "timestamp_utc")
    distinct_keys = complete_df.selectExpr(
        "park_id", "ride_id", "unix_seconds(timestamp_utc) AS second"
    ).distinct()
    # Converting after the `distinct` forces a separate shuffle for a join on these keys. Spark's skew join
    # optimization only applies when both sides come directly from a shuffle.
    return distinct_keys.selectExpr(
        "park_id", "ride_id", "timestamp_seconds(second) AS second_utc"
    )


def anti_join_stored(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Return the incoming rows whose `keys` are not in `stored_df`.

    If the incoming `row_count` is known and at most `PROBE_LIMIT`, the incoming keys are broadcast in a semi join
    against the stored rows. Only the matching keys are broadcast back, so the stored data is never shuffled.

    Otherwise a sort-merge join is forced. Stored readings compress so well that Spark would broadcast many
    millions of rows based on their file size.
    """
    if not _within_probe_limit(row_count):
        return incoming_df.join(stored_df.hint("merge"), list(keys), "left_anti")
    return _drop_stored_matches(incoming_df, incoming_df.select(*keys), stored_df)


def anti_join_loaded(
    incoming_df: DataFrame, stored_df: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return the incoming readings whose (park, ride, UTC second) key isn't stored. Duplicates within the batch are kept.

    Pass the incoming `row_count` if it is known; see `anti_join_stored`.
    """
    stored_keys = (
        with_reading_key(stored_df)
        if _within_probe_limit(row_count)
        else get_loaded_keys(stored_df)
    )
    return anti_join_stored(
        with_reading_key(incoming_df), stored_keys, READING_KEY, row_count
    ).select(*incoming_df.columns)


def anti_join_loaded_candidates(
    incoming_df: DataFrame,
    candidates_df: DataFrame,
    stored_df: DataFrame,
    candidate_count: int,
) -> DataFrame:
    """Like `anti_join_loaded`, but assume that only the keys in `candidates_df` can already be stored.

    If `candidate_count` is at most `PROBE_LIMIT`, neither the stored nor the incoming rows are shuffled, regardless of size.
    """
    if not _within_probe_limit(candidate_count):
        return anti_join_loaded(incoming_df, stored_df)
    candidate_keys = with_reading_key(candidates_df).select(*READING_KEY)
    return _drop_stored_matches(
        with_reading_key(incoming_df), candidate_keys, with_reading_key(stored_df)
    ).select(*incoming_df.columns)


def _drop_stored_matches(
    incoming_df: DataFrame, probe_keys: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Drop incoming rows whose key is in both `probe_keys` and `stored_df`. `probe_keys` must be small enough to broadcast."""
    join_keys = probe_keys.columns
    matched_keys = (
        stored_df.select(*join_keys)
        .join(broadcast(probe_keys), join_keys, "left_semi")
        .distinct()
    )
    return incoming_df.join(broadcast(matched_keys), join_keys, "left_anti")


def _within_probe_limit(row_count: int | None) -> bool:
    return row_count is not None and row_count <= PROBE_LIMIT

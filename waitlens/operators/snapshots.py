"""Parse and flatten stored snapshots of the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)
from pyspark.sql.types import ArrayType

from waitlens.functions.clock import utc_date
from waitlens.operators.filters import filter_utc_days
from waitlens.operators.frames import compute_once
from waitlens.schemas import FEED_PAYLOAD, BOOLEAN, schema
from waitlens.scratch import materialize

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_ENTRIES_SQL = """
    CASE WHEN size(parsed) = 2 AND get(parsed, 0) IS NOT NULL AND get(parsed, 1).end_of_payload THEN concat(
        flatten(transform(
            ifnull(parsed[0].lands, array()),
            land -> transform(ifnull(land.rides, array()), ride -> struct(land.name AS land, ride AS ride))
        )),
        transform(ifnull(parsed[0].rides, array()), ride -> struct(string(NULL) AS land, ride AS ride))
    ) END
"""


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse `payload` and replace it with `entries`: the rides of each land in order, then the top-level rides.

    Missing arrays are treated as empty. `entries` is null unless the payload is exactly one complete JSON object.
    """
    # Spark stops parsing after the first JSON value, so append a sentinel to detect trailing content.
    with_sentinel = concat(lit("["), "payload", lit(',{"end_of_payload":true}]'))
    parsed = from_json(
        with_sentinel,
        ArrayType(schema(FEED_PAYLOAD, end_of_payload=BOOLEAN)),
        _STRICT_JSON_OPTIONS,
    )
    with_entries = compute_once(
        compute_once(snapshots, parsed=parsed), entries=expr(_ENTRIES_SQL)
    )
    return with_entries.drop("payload", "parsed")


def explode_entries(parsed_snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per entry, with its 1-based `position`, `land`, `id`, `name`, `is_open` and `wait_time`.

    With `keep_empty`, a snapshot without entries produces one row with nulls in those columns.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    exploded = parsed_snapshots.select(
        "*", explode_fn("entries").alias("index", "entry")
    )
    return exploded.selectExpr(
        "snapshot_id",
        "index + 1 AS position",
        "park_id",
        "collected_at",
        "entry.land",
        "entry.ride.*",
    )


def flatten_snapshots(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Flatten snapshots to one row per ride entry, keeping duplicates. Malformed payloads have no entries."""
    entries = explode_entries(parse_snapshots(snapshots), keep_empty)
    return entries.withColumnsRenamed({"id": "ride_id", "name": "ride_name"})


def get_latest_per_park(snapshots: DataFrame) -> DataFrame:
    """Return each park's latest snapshot by `collected_at`, then `snapshot_id`. Supports streaming input."""
    latest = F.max(struct("collected_at", "snapshot_id", "payload"))
    return (
        snapshots.groupBy("park_id")
        .agg(latest.alias("newest"))
        .select("park_id", "newest.*")
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the same result as `get_latest_per_park`, optimized for a stored archive.

    Payloads make up nearly all of an archive's size, so each park's latest timestamp is computed without reading
    them. The scan then prunes all other days, and only the snapshots at those timestamps are compared.
    """
    latest_times = materialize(
        snapshots.groupBy("park_id")
        .agg(F.max("collected_at"))
        .toDF("park", "last_time"),
        "last-times",
    )
    pruned = filter_utc_days(
        snapshots,
        "collected_at",
        latest_times.select(utc_date("last_time").alias("day")),
    )
    return get_latest_per_park(
        pruned.join(
            latest_times, expr("park_id <=> park AND collected_at = last_time"), "semi"
        )
    )

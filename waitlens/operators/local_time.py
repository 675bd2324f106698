"""Conversion between UTC timestamps and each park's local time.

Converting with a per-row time zone makes Spark parse the zone name for every row, which costs more than
the rest of a typical query. Instead, UTC offsets come from a small lookup table keyed by zone and week.
Per-row conversion is the fallback for weeks around a DST transition and years the lookup doesn't cover.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from waitlens.functions.clock import DAY, HOUR
from waitlens.operators.frames import compute_once
from waitlens.rules import DEFAULT_TIMEZONE

_WEEK = 7 * DAY
_LOOKUP_YEARS = (2015, 2036)


def enrich_timezone(df: DataFrame, parks: DataFrame) -> DataFrame:
    """Add `zone`: the park's configured time zone, or UTC for a park that isn't configured."""
    return _join_zones(df, parks.selectExpr("park_id", "timezone AS zone"))


def _join_zones(df: DataFrame, park_zones: DataFrame) -> DataFrame:
    return df.join(park_zones, "park_id", "left").fillna({"zone": DEFAULT_TIMEZONE})


def with_fixed_offset(parks: DataFrame, offset_hours: int) -> DataFrame:
    """Replace every park's time zone with a fixed UTC offset, to reproduce files generated with one."""
    return parks.withColumn("timezone", lit(f"{offset_hours:+03d}:00"))


def _utc_offset_sql(micros_sql: str) -> str:
    """Return SQL for the UTC offset of `zone` at an epoch timestamp, both in microseconds."""
    return f"unix_micros(from_utc_timestamp(timestamp_micros({micros_sql}), zone)) - ({micros_sql})"


def _build_weekly_offsets(zones: DataFrame) -> DataFrame:
    """Build a lookup of `steady_offset` by `zone_week`; null if the offset changes in or within a day of that week.

    The one-day margin makes the lookup valid for local times as well as UTC timestamps.
    """
    first_week, last_week = (
        (date(year, 1, 1) - date(1970, 1, 1)).days // 7 for year in _LOOKUP_YEARS
    )
    before = _utc_offset_sql(f"week * {_WEEK} - {DAY}")
    after = _utc_offset_sql(f"week * {_WEEK} + {_WEEK + DAY}")
    weeks = zones.selectExpr(
        "*", f"explode(sequence({first_week}L, {last_week}L)) AS week"
    )
    return weeks.selectExpr(
        "zone_hash ^ week AS zone_week",
        f"if({before} = {after}, {after}, NULL) AS steady_offset",
    )


def _with_utc_offset(
    df: DataFrame, parks: DataFrame, micros_sql: str, fallback_sql: str
) -> DataFrame:
    """Add `zone` and `utc_offset` for the time in `micros_sql`, using `fallback_sql` when the lookup has no offset."""
    # Hash join probes are several times faster with a single integer join key than with a string key.
    park_zones = parks.selectExpr(
        "park_id", "timezone AS zone", "xxhash64(timezone) AS zone_hash"
    )
    keyed = _join_zones(df, park_zones).selectExpr(
        "*", f"zone_hash ^ ({micros_sql} div {_WEEK}) AS zone_week"
    )
    # Safe to broadcast: with about 600 IANA zones, this stays under a million narrow rows for any number of parks.
    offset_lookup = broadcast(
        _build_weekly_offsets(park_zones.drop("park_id").distinct())
    )
    offset = expr(f"coalesce(steady_offset, if(zone = 'UTC', 0, {fallback_sql}))")
    joined = keyed.join(offset_lookup, "zone_week", "left")
    return compute_once(joined, utc_offset=offset).drop(
        "zone_hash", "zone_week", "steady_offset"
    )


def localize(
    df: DataFrame, parks: DataFrame, timestamp_col: str = "timestamp_utc"
) -> DataFrame:
    """Add park-local date and time columns derived from `timestamp_col`, accounting for DST.

    The new columns are `zone`, `utc_offset` and `time_of_day` (both in microseconds), `local_date` and
    `local_hour`. No rows are dropped; a null timestamp gives a null local date and time.
    """
    utc_micros = f"unix_micros(`{timestamp_col}`)"
    local_micros = f"({utc_micros} + utc_offset)"
    time_of_day = f"pmod({local_micros}, {DAY})"
    return _with_utc_offset(
        df, parks, utc_micros, _utc_offset_sql(utc_micros)
    ).selectExpr(
        "*",
        f"date_from_unix_date(({local_micros} - {time_of_day}) div {DAY}) AS local_date",
        f"{time_of_day} AS time_of_day",
        f"int({time_of_day} div {HOUR}) AS local_hour",
    )


def with_instant(df: DataFrame, parks: DataFrame) -> DataFrame:
    """Add `zone`, `utc_offset` and `timestamp_utc` to rows that have `local_date` and `time_of_day`.

    A local time that is ambiguous or nonexistent due to a DST transition uses the pre-transition offset.
    """
    local_micros = f"(unix_date(local_date) * {DAY} + time_of_day)"
    fallback_sql = f"{local_micros} - unix_micros(to_utc_timestamp(timestamp_micros({local_micros}), zone))"
    with_offset = _with_utc_offset(df, parks, local_micros, fallback_sql)
    return with_offset.selectExpr(
        "*", f"timestamp_micros({local_micros} - utc_offset) AS timestamp_utc"
    )


def localize_observations(observations: DataFrame, parks: DataFrame) -> DataFrame:
    """Localize observations that have a non-null park and timestamp. Most analyses start from this.

    The stored `timezone` column is ignored because loaders have populated it incorrectly.
    """
    return localize(
        observations.filter("park_id IS NOT NULL AND timestamp_utc IS NOT NULL"), parks
    )

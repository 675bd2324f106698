"""Adapters from each source schema to the curated layout or the fact table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ifnull

from waitlens.functions.clock import format_time_of_day, split_local_time
from waitlens.functions.parsing import coerce_id, parse_time_of_day, parse_date
from waitlens.functions.waits import derive_open_flag
from waitlens.operators.aliases import alias_exact, with_display_name
from waitlens.operators.frames import compute_once
from waitlens.operators.local_time import localize, with_instant
from waitlens.operators.rides import (
    enrich_land,
    build_ride_dictionary,
    resolve_by_normalized_name,
    resolve_ride_id,
)
from waitlens.rules import DEFAULT_TIMEZONE, UNKNOWN_LAND
from waitlens.schemas import OBSERVATIONS, ROW_LINEAGE

# Adapters output local time as `local_date` and `time_of_day`; `to_curated_layout` converts these to the file columns.
_IDENTITY_COLUMNS = [*ROW_LINEAGE.names, "id", "name"]


def to_curated_layout(df: DataFrame) -> DataFrame:
    """Replace `local_date` and `time_of_day` with the curated layout's `data_local` and `hora_local`."""
    formatted_df = df.withColumn("time_of_day", format_time_of_day("time_of_day"))
    return formatted_df.withColumnsRenamed(
        {"local_date": "data_local", "time_of_day": "hora_local"}
    )


def with_curated_date(curated_df: DataFrame) -> DataFrame:
    """Add `local_date` from `data_local`, which may be either a date or a manually edited string."""
    if dict(curated_df.dtypes)["data_local"] == "date":
        return curated_df.withColumn("local_date", col("data_local"))
    return compute_once(curated_df, local_date=parse_date("data_local"))


def adapt_legacy_export(legacy_df: DataFrame, rides: DataFrame) -> DataFrame:
    """Adapt legacy chart exports, which have inconsistent ride names, no ID or open flag, and local timestamps.

    The ride ID and canonical name are looked up by normalized name. Unmatched rows are dropped.
    """
    local_date, time_of_day = split_local_time("date_time")
    resolved_df = resolve_by_normalized_name(legacy_df, rides, "ride").filter(
        "id IS NOT NULL"
    )
    return resolved_df.select(
        *_IDENTITY_COLUMNS,
        derive_open_flag("always").alias("is_open"),
        "wait_time",
        local_date.alias("local_date"),
        time_of_day.alias("time_of_day"),
    )


def adapt_api_dump(
    dump_df: DataFrame, aliases: DataFrame, parks: DataFrame
) -> DataFrame:
    """Adapt recovered API dumps and apply exact aliases. No rows are dropped.

    The API timestamp takes precedence; the local date and time are only a fallback when it is missing.
    """
    localized_df = localize(
        alias_exact(dump_df, aliases, "name"), parks, "last_updated_api"
    )
    return localized_df.select(
        *_IDENTITY_COLUMNS,
        "wait_time",
        ifnull("local_date", "data_local").alias("local_date"),
        ifnull("time_of_day", parse_time_of_day("hora_local")).alias("time_of_day"),
    )


def adapt_split_export(
    export_df: DataFrame, aliases: DataFrame, rides: DataFrame
) -> DataFrame:
    """Adapt monthly exports, which have separate date and time columns and no ride IDs.

    Exact aliases are applied before the ride ID is looked up by name. Unmatched rows are dropped.
    """
    return filter_identified_split_rows(
        resolve_ride_id(
            with_display_name(export_df, aliases), build_ride_dictionary(rides)
        )
    )


def filter_identified_split_rows(resolved_df: DataFrame) -> DataFrame:
    """Keep monthly export rows with a resolved `name` and `id`. Times not in `HH:mm:ss` format become null."""
    return resolved_df.filter("id IS NOT NULL").select(
        *_IDENTITY_COLUMNS,
        derive_open_flag("non_negative").alias("is_open"),
        "wait_time",
        "local_date",
        parse_time_of_day("local_time", require_seconds=True).alias("time_of_day"),
    )


def conform_schema(
    df: DataFrame, parks: DataFrame, timestamp_col: str, *passthrough_cols: str
) -> DataFrame:
    """Map feed columns (`id`, `name`, `land`) to the nine fact columns, using `timestamp_col` as the event time.

    Unconfigured parks get a null name and the UTC time zone. `passthrough_cols` are appended after the fact columns.
    """
    renamed_df = df.selectExpr(
        "park_id",
        "land",
        "id AS ride_id",
        "name AS ride_name",
        "wait_time",
        "is_open",
        f"`{timestamp_col}` AS timestamp_utc",
        *passthrough_cols,
    )
    enriched_df = renamed_df.join(
        parks.select("park_id", "park_name", "timezone"), "park_id", "left"
    )
    return enriched_df.fillna(
        {"land": UNKNOWN_LAND, "timezone": DEFAULT_TIMEZONE}
    ).select(*OBSERVATIONS.names, *passthrough_cols)


def curated_to_observations(
    curated_df: DataFrame, parks: DataFrame, rides: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Convert typed or manually edited curated rows to the fact schema, followed by `passthrough_cols`.

    `timestamp_utc` is null where the date or time is invalid, and an invalid ID becomes 0.
    """
    parsed_df = with_curated_date(curated_df).withColumn(
        "time_of_day", parse_time_of_day("hora_local")
    )
    typed_df = parsed_df.withColumn("id", coerce_id(col("id").cast("string")))
    return conform_schema(
        enrich_land(with_instant(typed_df, parks), rides, "id"),
        parks,
        "timestamp_utc",
        *passthrough_cols,
    )

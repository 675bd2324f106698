"""Bloom filters over reading keys, stored as a regular table.

There is one *blocked* Bloom filter (Putze et al., 2007) per park and UTC day, sized by its number of readings.
Each key sets all its bits in one 64-bit block, and each block is a row. Building is therefore an aggregation and
probing is a join, so no filter has to fit on a single machine, however large the park-day is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from waitlens.functions.clock import utc_date
from waitlens.operators.filters import drop_incomplete
from waitlens.schemas import DATE, LONG, schema
from waitlens.scratch import materialize

KEY_FILTER_SCHEMA = schema(park_id=LONG, day=DATE, blocks=LONG, block=LONG, bits=LONG)
KEY_COLUMNS = ("park_id", "ride_id", "timestamp_utc")

# These settings keep the false positive rate below 0.1%.
KEYS_PER_BLOCK = 2
BITS_PER_KEY = 7

_PARK_DAY_KEY = ["park_id", "day"]
_BLOCK_KEY = [*_PARK_DAY_KEY, "blocks", "block"]


def _select_keys_with_day(readings: DataFrame) -> DataFrame:
    return drop_incomplete(readings, *KEY_COLUMNS).select(
        *KEY_COLUMNS, utc_date("timestamp_utc").alias("day")
    )


def _with_block_and_mask(keys_df: DataFrame, filter_sizes: DataFrame) -> DataFrame:
    """Add each key's `block` index and bit `mask`, once per size (`blocks`) that its park-day has in `filter_sizes`."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(pattern, {6 * bit}) & 63))"
        for bit in range(BITS_PER_KEY)
    )
    joined_df = keys_df.join(materialize(filter_sizes, "filter-sizes"), _PARK_DAY_KEY)
    hashed_df = joined_df.selectExpr(
        "*", "xxhash64(bigint(ride_id), unix_seconds(timestamp_utc)) AS pattern"
    )
    return hashed_df.selectExpr(
        "*", "pmod(xxhash64(pattern), blocks) AS block", f"{mask_sql} AS mask"
    )


def build_key_filters(readings: DataFrame) -> DataFrame:
    """Build Bloom filter blocks (`KEY_FILTER_SCHEMA`) over the (park, ride, UTC second) keys, skipping keys with nulls.

    Sizes are powers of two, which limits the number of distinct sizes across loads. Empty blocks are omitted.
    """
    keys_df = _select_keys_with_day(readings)
    num_blocks = expr(
        f"shiftleft(1L, int(ceil(log2(greatest(count(*) / {KEYS_PER_BLOCK}, 1))))) AS blocks"
    )
    filters = (
        _with_block_and_mask(keys_df, keys_df.groupBy(*_PARK_DAY_KEY).agg(num_blocks))
        .groupBy(*_BLOCK_KEY)
        .agg(bit_or("mask").alias("bits"))
    )
    return filters.sortWithinPartitions("day", "park_id", "block")


def possibly_stored(readings: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the distinct `KEY_COLUMNS` of readings that any of the `filters` might contain. All others are definitely new."""
    probes = _with_block_and_mask(
        _select_keys_with_day(readings),
        filters.select(*_PARK_DAY_KEY, "blocks").distinct(),
    ).join(filters, _BLOCK_KEY)
    return probes.filter("(bits & mask) = mask").select(*KEY_COLUMNS).distinct()

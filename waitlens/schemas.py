"""Explicit schemas for every input and stored table. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(source: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of `source`, in the order given."""
    return StructType([source[name] for name in names])


# Fact table grain: one wait time, in minutes, per park, ride and timestamp.
OBSERVATIONS = schema(
    park_id=LONG,
    park_name=STRING,
    land=STRING,
    ride_id=LONG,
    ride_name=STRING,
    wait_time=LONG,
    is_open=BOOLEAN,
    timestamp_utc=TIMESTAMP,
    timezone=STRING,
)

# One row per text file; `content` is null when the file could not be read.
TEXT_FILES = schema(file_path=STRING, content=STRING)

# Row-level lineage. Source order is defined by `file_path`, then `line_no`.
ROW_LINEAGE = schema(file_path=STRING, line_no=LONG, park_id=LONG)

POLL_LINE = schema(
    id=LONG,
    name=STRING,
    is_open=BOOLEAN,
    wait_time=LONG,
    last_updated_api=TIMESTAMP,
    collected_at=TIMESTAMP,
    land=STRING,
)
RAW_POLLS = schema(ROW_LINEAGE, POLL_LINE)

# The curated schema uses park-local time: `data_local` is the date and `hora_local` the time of day.
CURATED_LINE = schema(
    id=LONG,
    name=STRING,
    is_open=BOOLEAN,
    wait_time=LONG,
    data_local=DATE,
    hora_local=STRING,
)
# Hand-edited curated files keep ids and dates as strings until they are validated.
EDITED_LINE = schema(
    id=STRING,
    name=STRING,
    is_open=BOOLEAN,
    wait_time=LONG,
    data_local=STRING,
    hora_local=STRING,
)
# Yearly datasets have normalized dates, but pass ids through unchanged.
YEARLY_LINE = schema(
    id=STRING,
    name=STRING,
    is_open=BOOLEAN,
    wait_time=LONG,
    data_local=DATE,
    hora_local=STRING,
)
CURATED_WAITS = schema(ROW_LINEAGE, EDITED_LINE)

LEGACY_EXPORT = schema(
    ROW_LINEAGE, ride=STRING, date_time=TIMESTAMP_NTZ, wait_time=LONG
)
API_DUMP = schema(
    ROW_LINEAGE,
    id=LONG,
    name=STRING,
    wait_time=LONG,
    last_updated_api=TIMESTAMP,
    data_local=DATE,
    hora_local=STRING,
)
SPLIT_EXPORT = schema(
    ROW_LINEAGE, ride_name=STRING, local_date=DATE, local_time=STRING, wait_time=LONG
)

LIVE_SNAPSHOTS = schema(
    snapshot_id=LONG, park_id=LONG, collected_at=TIMESTAMP, payload=STRING
)
_FEED_RIDES = ArrayType(schema(id=LONG, name=STRING, is_open=BOOLEAN, wait_time=LONG))
FEED_PAYLOAD = schema(
    lands=ArrayType(schema(name=STRING, rides=_FEED_RIDES)), rides=_FEED_RIDES
)

PARKS = schema(
    park_id=LONG,
    slug=STRING,
    old_slug=STRING,
    park_name=STRING,
    timezone=STRING,
    priority=LONG,
    backfill_start=DATE,
    backfill_end=DATE,
)
RIDES = schema(ride_id=LONG, park_id=LONG, ride_name=STRING, land=STRING)
RIDE_ALIASES = schema(rule_no=LONG, match_kind=STRING, pattern=STRING, canonical=STRING)
PARK_CALENDAR = schema(
    park_id=LONG,
    cal_date=DATE,
    park_open=BOOLEAN,
    park_opening_time=STRING,
    park_closing_time=STRING,
)

TABLES = {
    "observations": OBSERVATIONS,
    "poll_files": TEXT_FILES,
    "raw_polls": RAW_POLLS,
    "curated_waits": CURATED_WAITS,
    "legacy_export": LEGACY_EXPORT,
    "api_dump": API_DUMP,
    "split_export": SPLIT_EXPORT,
    "live_snapshots": LIVE_SNAPSHOTS,
    "parks": PARKS,
    "rides": RIDES,
    "ride_aliases": RIDE_ALIASES,
    "park_calendar": PARK_CALENDAR,
}

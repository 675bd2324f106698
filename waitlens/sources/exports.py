"""Readers for the CSV source directories, each returning the schema of the table of the same name.

Except for poll files, each source directory has one folder per park, named after the park's slug or old slug. Files
in other folders are reported, and their rows have a null `park_id`. A missing directory yields an empty table, so
jobs can continue without that source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from waitlens import schemas
from waitlens.functions.parsing import parse_integer
from waitlens.functions.paths import folder_name
from waitlens.scratch import materialize
from waitlens.sources.loose_csv import CsvScanResult, parse_files, scan_csv_tree
from waitlens.sources.text_files import (
    get_relative_path,
    scan_text_files,
    with_file_lineage,
)

# Mappings from column name to CSV header, where the two differ.
_LEGACY_HEADERS = {"ride": "Ride", "date_time": "Date/Time", "wait_time": "Wait Time"}
_SPLIT_HEADERS = {"local_date": "date", "local_time": "time"}
_PARK_SHEET_HEADERS = {"cal_date": "date"}

ParkIdResolver = Callable[[DataFrame], DataFrame]


def _make_folder_park_resolver(parks: DataFrame, levels_up: int = 1) -> ParkIdResolver:
    """Return a resolver that adds `park_id` by joining the folder name `levels_up` above each file to park slugs.

    If several parks share a slug, use the first when ordered by `priority`, then `park_id`.
    """
    park_slugs = parks.withColumn("slug", expr("explode(array(slug, old_slug))"))
    slug_lookup = park_slugs.groupBy("slug").agg(
        expr("min(struct(priority, park_id)).park_id AS park_id")
    )
    slug = folder_name("file_path", levels_up)
    return (
        lambda df: df.withColumn("slug", slug)
        .join(slug_lookup, "slug", "left")
        .drop("slug")
    )


def _make_constant_park_resolver(park_id: int) -> ParkIdResolver:
    return lambda df: df.withColumn("park_id", lit(park_id).cast("long"))


def _scan_with_schema(
    spark: SparkSession,
    root: str,
    schema: StructType,
    required_header: str,
    headers: Mapping[str, str],
    park_resolver: ParkIdResolver,
) -> CsvScanResult:
    """Read the CSV files that contain `required_header`, parsing all non-lineage fields of `schema` from them."""
    data_fields = [field for field in schema if field not in schemas.ROW_LINEAGE]
    csv_schema = schemas.schema(
        **{headers.get(field.name, field.name): field.dataType for field in data_fields}
    )
    tree = scan_csv_tree(spark, root, csv_schema, required_header, park_resolver)
    renamed_df = tree.rows.withColumnsRenamed(
        {header: name for name, header in headers.items()}
    )
    status = expr("if(status = 'ok' AND park_id IS NULL, 'unknown_park', status)")
    return CsvScanResult(
        renamed_df.select(*schema.names, "bad_lines"),
        tree.files.withColumn("status", status),
    )


def rows_of_known_parks(tree: CsvScanResult) -> DataFrame:
    """Return the rows with a non-null `park_id`, dropping `bad_lines` to match the table schema."""
    return tree.rows.filter("park_id IS NOT NULL").drop("bad_lines")


def scan_poll_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all daily poll files under `root`."""
    return parse_files(scan_text_files(spark, root, ["*.csv"]), schemas.POLL_LINE)


def scan_legacy_export(
    spark: SparkSession, root: str, parks: DataFrame
) -> CsvScanResult:
    """Read chart downloads (`<slug>/*.csv`) with the columns `Ride`, `Date/Time` and `Wait Time`."""
    return _scan_with_schema(
        spark,
        root,
        schemas.LEGACY_EXPORT,
        "Ride",
        _LEGACY_HEADERS,
        _make_folder_park_resolver(parks),
    )


def scan_api_dump(spark: SparkSession, root: str, parks: DataFrame) -> CsvScanResult:
    """Read API dumps (`<slug>/*.csv`), timestamped by `last_updated_api`, by `data_local` and `hora_local`, or both."""
    return _scan_with_schema(
        spark, root, schemas.API_DUMP, "id", {}, _make_folder_park_resolver(parks)
    )


def scan_split_export(
    spark: SparkSession, root: str, parks: DataFrame
) -> CsvScanResult:
    """Read monthly exports (`<slug>/*.csv`) with the columns `ride_name`, `date`, `time` and `wait_time`."""
    return _scan_with_schema(
        spark,
        root,
        schemas.SPLIT_EXPORT,
        "ride_name",
        _SPLIT_HEADERS,
        _make_folder_park_resolver(parks),
    )


def scan_curated_waits(
    spark: SparkSession, root: str, parks: DataFrame
) -> CsvScanResult:
    """Read hand-edited monthly files (`<slug>/YYYY/MM.csv`), keeping IDs, dates and times as strings."""
    return _scan_with_schema(
        spark,
        root,
        schemas.CURATED_WAITS,
        "id",
        {},
        _make_folder_park_resolver(parks, levels_up=2),
    )


def with_typed_ids_and_lineage(curated_df: DataFrame, root: str) -> DataFrame:
    """Return `scan_curated_waits` rows with an integer `id`, the file's year and month, and `root`-relative paths."""
    typed_df = curated_df.withColumns(
        {
            "file_path": get_relative_path(curated_df.sparkSession, root),
            "id": parse_integer("id"),
        }
    )
    data_columns = [
        name
        for name in schemas.CURATED_WAITS.names
        if name not in schemas.ROW_LINEAGE.names
    ]
    return with_file_lineage(typed_df).select(
        "file_path", "year_file", "month_file", "park_id", *data_columns, "bad_lines"
    )


def scan_yearly_files(spark: SparkSession, path: str, park_id: int) -> CsvScanResult:
    """Read a single park's yearly CSV files with the same schema as `scan_curated_waits`."""
    return _scan_with_schema(
        spark,
        path,
        schemas.CURATED_WAITS,
        "id",
        {},
        _make_constant_park_resolver(park_id),
    )


def scan_operating_calendar(
    spark: SparkSession, path: str, park_id: int | None = None
) -> DataFrame:
    """Read the operating calendar from CSV using the `PARK_CALENDAR` schema.

    If `park_id` is given, the input is a single-park sheet with no park column and `date` in place of `cal_date`.
    """
    schema = schemas.PARK_CALENDAR
    if park_id is None:
        tree = scan_csv_tree(spark, path, schema, "cal_date")
    else:
        tree = _scan_with_schema(
            spark,
            path,
            schema,
            "date",
            _PARK_SHEET_HEADERS,
            _make_constant_park_resolver(park_id),
        )
    if invalid_file := tree.files.filter(
        "status IN ('unreadable', 'no_id') OR bad_lines > 0"
    ).first():
        raise ValueError(
            f"the calendar can't be read whole, and its missing days would count as closed: {invalid_file}"
        )
    return materialize(tree.rows.select(*schema.names), "calendar")

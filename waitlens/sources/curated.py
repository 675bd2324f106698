"""Curated CSV stores, partitioned by park and month or by park and year.

Writes use dynamic partition overwrite, which replaces only the partitions present in the data. They are
idempotent, so an interrupted write can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, regexp_extract, year
from pyspark.sql.types import StructType

from waitlens import folders
from waitlens.operators.frames import empty_frame
from waitlens.schemas import CURATED_LINE, INT, LONG, YEARLY_LINE, schema
from waitlens.sources.text_files import list_files, get_relative_path

MONTH_PARTITION_SCHEMA = schema(park_id=LONG, year=INT, month=INT)
YEAR_PARTITION_SCHEMA = schema(park_id=LONG, year=INT)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Names may contain line breaks, so files are not splittable on read. This limit keeps them near 100 MB.
_MAX_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, replacing: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV that round-trips losslessly through `read_csv`.

    If `replacing` is given, partition by those columns and overwrite only the partitions present in `df`.
    Otherwise, `path` must not exist.
    """
    writer = df.write.options(maxRecordsPerFile=_MAX_ROWS_PER_FILE, **_CSV_OPTIONS)
    if replacing:
        writer = (
            writer.partitionBy(*replacing)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, or return an empty DataFrame if `path` does not exist.

    `table_schema` includes the partition columns. A type mismatch raises an error instead of producing a null.
    """
    if not folders.exists(spark, path):
        return empty_frame(spark, table_schema)
    # With a null sentinel that never occurs, an empty field is null and a quoted empty field stays an empty string.
    reader = spark.read.schema(table_schema).options(
        mode="FAILFAST", multiLine="true", nullValue="\uffff", **_CSV_OPTIONS
    )
    return reader.csv(path).select(*table_schema.names)


def with_month_partition_columns(curated: DataFrame) -> DataFrame:
    """Add the `year` and `month` partition columns, derived from each row's local date."""
    return curated.withColumns(
        {"year": year("data_local"), "month": month("data_local")}
    )


def write_monthly(curated: DataFrame, store: str) -> None:
    """Write curated rows partitioned by park and month, coalescing small partitions and splitting large ones."""
    df = with_month_partition_columns(curated).select(
        *MONTH_PARTITION_SCHEMA.names, *CURATED_LINE.names
    )
    write_csv(
        df.hint("rebalance", *MONTH_PARTITION_SCHEMA.names),
        store,
        replacing=MONTH_PARTITION_SCHEMA.names,
    )


def read_monthly(
    spark: SparkSession, store: str, line: StructType = CURATED_LINE
) -> DataFrame:
    """Read a monthly store, including the `park_id`, `year` and `month` partition columns."""
    return read_csv(spark, store, schema(MONTH_PARTITION_SCHEMA, line))


def list_month_partitions(spark: SparkSession, store: str) -> DataFrame:
    """List the `park_id`, `year` and `month` of each partition in a monthly store without opening any files."""
    pattern = r"\Apark_id=(-?\d+)/year=(-?\d+)/month=(\d+)/[^/._][^/]*\z"
    partition_columns = [
        regexp_extract(get_relative_path(spark, store), pattern, group)
        .try_cast(field.dataType)
        .alias(field.name)
        for group, field in enumerate(MONTH_PARTITION_SCHEMA, start=1)
    ]
    return list_files(spark, store).select(*partition_columns).dropna().distinct()


def read_yearly(spark: SparkSession, store: str) -> DataFrame:
    """Read a yearly store, including the `park_id` and `year` partition columns."""
    return read_csv(spark, store, schema(YEAR_PARTITION_SCHEMA, YEARLY_LINE))

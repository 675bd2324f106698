"""Read and write fact rows as JSON Lines, a load format that most warehouses support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.folders import Draft
from waitlens.schemas import OBSERVATIONS

_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}
# Gzip files are not splittable, so this caps a single reader's input at about 250 MB uncompressed.
ROWS_PER_FILE = 1_000_000


def write_jsonl(observations: DataFrame, path: str, compression: str = "none") -> None:
    """Write UTF-8 JSON Lines to the new directory `path`, with explicit nulls and timestamps truncated to seconds.

    The directory is published only when complete, so a loader watching for it never sees partial output.

    Uncompressed JSON is dozens of times larger than Parquet, so set `compression` to "gzip" for full-table
    exports. Warehouses and `read_jsonl` read gzipped files directly.
    """
    write_options = {
        "compression": compression,
        "maxRecordsPerFile": ROWS_PER_FILE,
        "ignoreNullFields": False,
    }
    with Draft(observations.sparkSession, path) as staged:
        observations.select(*OBSERVATIONS.names).write.options(
            **write_options, **_JSON_OPTIONS
        ).json(staged.path)
        staged.publish()


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_jsonl`. A malformed record raises an error instead of producing a row of nulls."""
    return (
        spark.read.schema(OBSERVATIONS)
        .options(mode="FAILFAST", timeZone="UTC")
        .json(path)
    )

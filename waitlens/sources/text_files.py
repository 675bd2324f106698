"""Read directories of text files as DataFrames, with one row per file (for small files) or one row per line.

Listing runs on the executors, so the file list is an ordinary DataFrame and is never collected to the driver.
All files are included, even empty ones and those whose file or directory name starts with `_` or `.`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    regexp_replace,
    substr,
    try_validate_utf8,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

from waitlens import folders
from waitlens.functions.paths import file_stem, folder_name
from waitlens.schemas import TIMESTAMP, LONG, STRING, schema
from waitlens.scratch import materialize
from waitlens.sources.task_files import read_lines, walk

# Maximum number of subdirectories a task lists before the rest are redistributed across the cluster.
FOLDERS_PER_TASK = 200

_LISTING_SCHEMA = schema(file_path=STRING, length=LONG)
_RAW_LINES_SCHEMA = schema(
    file_path=STRING, split_start=LONG, serial=LONG, raw=BinaryType()
)
_BINARY_FILE_SCHEMA = schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)

# Total bytes read per task, bytes buffered at a time, and the estimated cost of opening a file, in bytes.
_BYTES_PER_TASK = 128 << 20
_BLOCK_BYTES = 8 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


def _repartition_work(df: DataFrame, row_count: int, num_tasks: float) -> DataFrame:
    """Repartition `df` to the larger of `num_tasks` and the default parallelism, capped at `row_count`."""
    target_partitions = max(
        math.ceil(num_tasks), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(max(min(target_partitions, row_count), 1))


def _repartition_by_bytes(df: DataFrame, length: Column) -> DataFrame:
    row_count, cost_bytes = df.agg(
        F.count("*"), zeroifnull(F.sum(length + _FILE_OPEN_COST_BYTES))
    ).first()
    return _repartition_work(df, row_count, cost_bytes / _BYTES_PER_TASK)


def list_files(
    spark: SparkSession,
    root: str,
    patterns: Sequence[str] = ("*",),
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """Return the `file_path` and `length` of every file at or under `root` whose name matches a glob in `patterns`.

    No file is opened, and a missing directory yields no rows. A small tree is listed by one task. For a large tree,
    each pass distributes the directories left unvisited by the previous pass across the cluster.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_entries = walk(
            (path for batch in batches for path in batch["file_path"].to_pylist()),
            folders_per_task,
        )
        matching_entries = (
            (path, length)
            for path, length in all_entries
            if length is None
            or any(
                fnmatchcase(path.rpartition("/")[2], pattern) for pattern in patterns
            )
        )
        for entries in batched(matching_entries, 10_000):
            paths, lengths = zip(*entries)
            yield pa.record_batch(
                {"file_path": paths, "length": pa.array(lengths, pa.int64())}
            )

    pending_df = spark.range(1, numPartitions=1).select(
        lit(folders.qualify_path(spark, root))
    )
    listings = []
    while True:
        listings.append(
            materialize(
                pending_df.toDF("file_path").mapInArrow(
                    list_partition, _LISTING_SCHEMA
                ),
                "listing",
            )
        )
        unvisited_df = listings[-1].filter("length IS NULL").select("file_path")
        if not (count := unvisited_df.count()):
            return reduce(DataFrame.union, listings).filter("length IS NOT NULL")
        pending_df = _repartition_work(
            unvisited_df, count, count / (folders_per_task + 1)
        )


def get_relative_path(spark: SparkSession, root: str) -> Column:
    """Return `file_path` relative to the `root` it was listed under."""
    return substr("file_path", lit(len(folders.qualify_path(spark, root)) + 2))


def with_bytes(files: DataFrame) -> DataFrame:
    """Add a `bytes` column to `list_files` output: each file's first `length` bytes, or null if the read fails.

    Downstream filters on other columns are pushed below the read, and no file is opened unless `bytes` is used.
    """

    def read_files(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for paths, lengths in batches:
            block_ids = np.cumsum(lengths.to_numpy()) // _BLOCK_BYTES
            for _, block in groupby(
                zip(block_ids, paths.to_pylist(), lengths.to_pylist()),
                key=lambda file: file[0],
            ):
                yield pa.array(
                    [read_lines(path, length, 0, length) for _, path, length in block],
                    pa.binary(),
                )

    repartitioned_df = _repartition_by_bytes(files, col("length"))
    return repartitioned_df.withColumn(
        "bytes", arrow_udf(read_files, BinaryType())("file_path", "length")
    )


def decode_utf8(column: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(column).cast("string"))


def scan_text_files(
    spark: SparkSession, root: str, patterns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the `file_path` and `content` of the files that `list_files` finds.

    Filters on `file_path` are pushed down to the listing, so excluded files are never opened. `content` is null for
    files that are unreadable or not valid UTF-8.
    """
    return with_bytes(list_files(spark, root, patterns)).select(
        "file_path", decode_utf8("bytes").alias("content")
    )


def stream_text_files(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `file_path` and `content` of files as they arrive. Each file must be moved into place atomically.

    Files can be staged under a name that starts with `_` or `.`, which the stream ignores. Use `jobs.sync` when such
    names must be ingested or when files are appended to.
    """
    options = {
        "recursiveFileLookup": "true",
        "ignoreCorruptFiles": "true",
        "ignoreMissingFiles": "true",
    }
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark URL-encodes the path but leaves plus signs literal, so escape them before decoding.
    path = expr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path")
    return reader.load(root).select(path, decode_utf8("content").alias("content"))


def scan_text_lines(files: DataFrame) -> DataFrame:
    """Read the `files` from `list_files` as one row per line, splitting large files across tasks.

    Line order within a file is given by `split_start`, then `serial`, the 0-based index within a split. `line` is null
    for invalid UTF-8, and the byte-order mark is stripped. `line_bytes` includes both the mark and the line feed. An
    unreadable split produces no rows.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            if block := read_lines(**split):
                lines = block.removesuffix(b"\n").split(b"\n")
                split_columns = [
                    pa.repeat(split[name], len(lines)) for name in ("path", "start")
                ]
                yield pa.record_batch(
                    [*split_columns, np.arange(len(lines)), lines],
                    _RAW_LINES_SCHEMA.names,
                )

    split_size = min(
        files.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        _BLOCK_BYTES,
    )
    offsets_df = files.filter("length > 0").selectExpr(
        "*", f"explode(sequence(0L, length - 1, {split_size})) AS start"
    )
    splits_df = offsets_df.selectExpr(
        "file_path AS path",
        "length",
        "start",
        f"least(start + {split_size}, length) AS stop",
    )
    lines = _repartition_by_bytes(splits_df, expr("stop - start")).mapInArrow(
        read_splits, _RAW_LINES_SCHEMA
    )
    strip_pattern = expr(
        r"if(split_start = 0 AND serial = 0, r'\A\x{FEFF}|\r\z', r'\r\z')"
    )
    decoded_columns = {
        "line": regexp_replace(decode_utf8("raw"), strip_pattern, lit("")),
        "line_bytes": expr("length(raw) + 1L"),
    }
    return materialize(lines.withColumns(decoded_columns).drop("raw"), "lines")


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add `year_file` and `month_file`: the unparsed directory name and file stem of a `YYYY/MM.csv` path."""
    return df.withColumns(
        {"year_file": folder_name("file_path"), "month_file": file_stem("file_path")}
    )

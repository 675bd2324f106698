"""Parquet tables with atomic, exactly-once batch writes.

A plain Parquet append can fail partway, and retrying it then duplicates rows. Here every batch is a named
*load* that is written to a staging directory and committed atomically:

    <table>/rack=<n>/shelf=<n>/load=<number>/month=<first day>/part-*.parquet

Writes are idempotent: a load whose name is already committed is skipped, so jobs and streams can safely retry
after a failure. Compaction writes a new load that supersedes the loads it merges. Committed files are immutable.
A table supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import replace
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    regexp_extract,
    timestamp_micros,
    trunc,
    unix_micros,
)
from pyspark.sql.types import StructType

from waitlens import folders, schemas
from waitlens.functions.clock import utc_date
from waitlens.operators.footprint import BatchFootprint, get_row_date
from waitlens.operators.frames import empty_frame, repartition_if_needed
from waitlens.reports import ObservedMetrics, log
from waitlens.scratch import materialize
from waitlens.sources.contents import (
    MANIFEST_NAME,
    Contents,
    Load,
    format_batch_name,
    get_load_folder,
    parse_batch_name,
)

_LOAD_NAME_PATTERN = r"[A-Za-z0-9_.-]+(@\d+)?"
_NAME_SCHEMA = schemas.schema(name=schemas.STRING)
_MERGE, _TAKEOVER = "_merge", "_takeover"
# Larger compactions are bulk loads. Shuffling by month alone would sort all of an input task's rows for a month in one task.
BULK_ROWS = 2_000_000


def generate_load_name(job: str) -> str:
    """Return a unique load name for a job that detects new rows itself."""
    return f"{job}-{uuid4().hex}"


def _is_bulk(loads: Iterable[Load]) -> bool:
    return sum(load.rows for load in loads) > BULK_ROWS


class AppendOnlyTable:
    """An append-only table.

    With a `time_column`, rows are partitioned by month and sorted by park and time. Parquet statistics then
    let readers skip other parks, without the small files that partitioning by park would produce.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time_column = time_column
        self._pinned: Contents | None = None

    def at(self, path: str) -> Self:
        """Return a table with the same definition at another path."""
        table = copy(self)
        table.path, table._pinned = path, None
        return table

    def pinned(self, loads: Iterable[Load] | None = None) -> Self:
        """Return a read snapshot pinned to the table's current state, or to only the given `loads`."""
        snapshot = copy(self)
        snapshot._pinned = self.contents() if loads is None else Contents(tuple(loads))
        return snapshot

    def contents(self) -> Contents:
        """Return the manifest: the active loads and each stream's last committed batch."""
        return self._pinned or Contents.of(self.spark, self.path)

    def loads(self) -> dict[str, int]:
        """Map each active load's name to its number, oldest first."""
        return {load.name: load.number for load in self.contents().loads}

    def load_folders(self) -> list[str]:
        """Return the directories of the active loads. All other loads have been compacted and may be expired."""
        return [self._folder(load) for load in self.contents().loads]

    def has(self, load_name: str) -> bool:
        """Return whether a load was committed, even if it has since been compacted.

        For a name from `format_batch_name`, this takes a single comparison.
        """
        snapshot = self.pinned()
        if batch := parse_batch_name(load_name):
            stream, batch_id = batch
            return batch_id <= snapshot.contents().last_batches.get(stream, -1)
        if load_name in snapshot.loads():
            return True
        merged_names_df = snapshot.ledger("names", _NAME_SCHEMA)
        return (
            merged_names_df is not None
            and not merged_names_df.filter(col("name") == load_name).isEmpty()
        )

    def append(
        self,
        df: DataFrame,
        load_name: str,
        ledgers: Mapping[str, DataFrame] | None = None,
        bulk: bool = False,
        ranges: int | None = None,
        before_publish: Callable[[DataFrame], object] | None = None,
    ) -> int:
        """Write `df` as a load unless `load_name` is already committed, and return the number of rows written.

        `ledgers` are side tables, such as the list of source files, that are committed atomically with the
        rows. If there are no rows and no ledgers, no load is created.

        A load is written in as few files as its month partitions allow. A `bulk` load, which spans many files anyway,
        also clusters each park's rows into a few of them. Both are split by compressed size, so one task may sort
        many millions of rows. With `ranges`, rows are instead range-partitioned by month, park and time into that many
        evenly sized tasks. Sampling the range bounds reads `df` a second time, so materialize it if it is expensive.

        `before_publish` is called with the staged rows before they are visible. If it raises, nothing is committed.
        """
        if not re.fullmatch(_LOAD_NAME_PATTERN, load_name):
            raise ValueError(
                f"a load name takes letters, digits, '_', '.' and '-' only: {load_name!r}"
            )
        snapshot = self.pinned()
        if snapshot.has(load_name):
            return 0
        return self._store(
            snapshot.contents(),
            df,
            load_name,
            ledgers or {},
            bulk=bulk,
            ranges=ranges,
            before_publish=before_publish,
        )

    def merge_small_loads(self) -> int:
        """Compact the latest loads into one if they are `due_for_merge`, and return the number of loads compacted.

        Concurrent readers see the same rows before and after. An interrupted compaction leaves the table unchanged.
        """
        manifest = self.contents()
        if to_merge := manifest.due_for_merge():
            df, ledgers = self.pinned(to_merge)._as_one_load(
                oldest=len(to_merge) == len(manifest.loads)
            )
            load_name = format_batch_name(_MERGE, manifest.last_number)
            rows_written = self._store(
                manifest,
                df,
                load_name,
                ledgers,
                replacing=len(to_merge),
                bulk=_is_bulk(to_merge),
            )
            log.info(
                "merged %d of the %d loads of %s: %d rows",
                len(to_merge),
                len(manifest.loads),
                self.path,
                rows_written,
            )
        return len(to_merge)

    def take_over(self, source: Self) -> None:
        """Initialize this new table with the current rows, ledgers and load names of the `source` table."""
        source = source.pinned()
        manifest, (df, ledgers) = source.contents(), source._as_one_load(oldest=True)
        load_name = format_batch_name(_TAKEOVER, manifest.last_number)
        self._store(
            replace(manifest, loads=()),
            df,
            load_name,
            ledgers,
            replacing=0,
            bulk=_is_bulk(manifest.loads),
        )

    def took_over(self, source: Self) -> bool:
        """Return whether this table was initialized from the latest version of `source`."""
        return (
            self.contents().last_batches.get(_TAKEOVER) == source.contents().last_number
        )

    def read(self, footprint: BatchFootprint | None = None) -> DataFrame:
        """Read the table, pruning the scan to the part that covers `footprint` if one is given."""
        return self._scan(footprint).select(*self.schema.names)

    def read_current(self) -> DataFrame:
        """Return the rows from `read` that are stored in the table's own directory."""
        return self.read()

    def read_near(self, batch_df: DataFrame, **options: str) -> DataFrame:
        """Read at least the rows that share a park and day with `batch_df`, which must have the table's time column.

        `options` are passed to `read`.
        """
        return self.read(BatchFootprint.of(batch_df, self.time_column), **options)

    def read_loads(self, load_name: str | None = None) -> DataFrame:
        """Read all loads, or only `load_name`. A load can be read by name only until it is compacted."""
        stored_df = self._scan()
        return (
            stored_df
            if load_name is None
            else stored_df.filter(self._in_load(load_name))
        ).select(*self.schema.names)

    def read_loads_since(self, start_micros: int) -> DataFrame:
        """Read the loads' rows at or after `start_micros`, pruning loads and month partitions that end earlier."""
        timestamped_loads = (
            load for load in self.contents().loads if load.newest is not None
        )
        snapshot = self.pinned(
            load for load in timestamped_loads if load.newest >= start_micros
        )
        start = timestamp_micros(lit(start_micros))
        time_filter = (col("month") >= trunc(utc_date(start), "month")) & (
            col(self.time_column) >= start
        )
        return snapshot._scan().filter(time_filter).select(*self.schema.names)

    def ledgers(self) -> dict[str, DataFrame]:
        """Return the ledgers, keyed by kind, that a rewrite of this table must preserve."""
        return {}

    def ledger(self, kind: str, schema: StructType) -> DataFrame | None:
        """Read the ledger `kind` across all loads, adding a `load` column. Return None if no load has that ledger."""
        paths = [
            f"{self._folder(load)}/_ledgers/{kind}"
            for load in self.contents().loads
            if kind in load.ledgers
        ]
        if not paths:
            return None
        load_number = regexp_extract(
            "_metadata.file_path", r"/load=(\d+)/_ledgers/", 1
        ).cast("long")
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("load", load_number)
        )

    def _folder(self, load: Load) -> str:
        return f"{self.path}/{get_load_folder(load.number)}"

    def _in_load(self, load_name: str) -> Column:
        return col("load") == self.loads().get(load_name, 0)

    def _folder_levels(self) -> tuple[str, ...]:
        return ("month",)

    def _indexes(self, load_path: str) -> dict[str, DataFrame]:
        """Return the index ledgers that each load derives from the rows it wrote to `load_path`."""
        return {}

    def _as_one_load(self, oldest: bool) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the combined rows and ledgers of these loads. `oldest` means that no other load precedes them."""
        ledgers = self.ledgers()
        load_names = [name for name in self.loads() if not parse_batch_name(name)]
        merged_names_df = self.ledger("names", _NAME_SCHEMA)
        if load_names or merged_names_df is not None:
            names_df = self.spark.range(1).select(
                explode(lit(load_names).cast("array<string>")).alias("name")
            )
            ledgers["names"] = (
                names_df
                if merged_names_df is None
                else names_df.union(merged_names_df.drop("load"))
            )
        df = self.read_current()
        sorted_ledgers = {
            kind: ledger_df.hint("rebalance").sortWithinPartitions(ledger_df.columns[0])
            for kind, ledger_df in ledgers.items()
        }
        return df if self.time_column else df.hint("rebalance"), sorted_ledgers

    def _store(
        self,
        manifest: Contents,
        df: DataFrame,
        load_name: str,
        ledgers: Mapping[str, DataFrame],
        replacing: int | None = None,
        bulk: bool = False,
        ranges: int | None = None,
        before_publish: Callable[[DataFrame], object] | None = None,
    ) -> int:
        """Stage and commit the next load after `manifest`. If `replacing` is set, commit it even when it is empty."""
        load_number = manifest.last_number + 1
        with folders.Draft(
            self.spark, f"{self.path}/{get_load_folder(load_number)}", inside=self.path
        ) as staging:
            metrics = self._write(
                df.select(*self.schema.names), staging.path, bulk, ranges
            )
            ledgers = {
                **ledgers,
                **(self._indexes(staging.path) if metrics["rows_written"] else {}),
            }
            for kind, ledger_df in ledgers.items():
                ledger_df.write.parquet(f"{staging.path}/_ledgers/{kind}")
            if before_publish:
                before_publish(
                    self.spark.read.schema(self.schema)
                    .parquet(staging.path)
                    .select(*self.schema.names)
                )
            load = Load(
                load_number,
                load_name,
                metrics["rows_written"],
                metrics.get("newest"),
                list(ledgers),
            )
            if load.rows or ledgers or replacing is not None:
                folders.write_text_file(
                    self.spark,
                    f"{staging.path}/{MANIFEST_NAME}",
                    manifest.with_load(load, replacing or 0).as_note(),
                )
                staging.publish()
        return load.rows

    def _write(
        self, df: DataFrame, path: str, bulk: bool, ranges: int | None
    ) -> dict[str, int | None]:
        metrics = {"rows_written": count("*")}
        if self.time_column is None:
            observed = ObservedMetrics(df, **metrics)
            observed.rows.write.parquet(path)
            return observed.result()
        if self.schema[self.time_column].dataType == schemas.TIMESTAMP:
            metrics["newest"] = F.max(unix_micros(self.time_column))
        with_month_df = df.withColumn(
            "month", trunc(get_row_date(df, self.time_column), "month")
        )
        partition_columns = self._folder_levels()
        sort_columns = ("month", "park_id", self.time_column)
        if ranges:
            repartitioned_df = with_month_df.repartitionByRange(ranges, *sort_columns)
        else:
            repartitioned_df = with_month_df.hint(
                "rebalance", *(("month", "park_id") if bulk else partition_columns)
            )
        observed = ObservedMetrics(repartitioned_df, **metrics)
        observed.rows.sortWithinPartitions(*sort_columns).write.partitionBy(
            *partition_columns
        ).parquet(path)
        return observed.result()

    def _scan(self, footprint: BatchFootprint | None = None) -> DataFrame:
        """Read the stored rows, including the partition columns `load` and `month`."""
        scan_schema = schemas.schema(self.schema, load=schemas.LONG, month=schemas.DATE)
        paths = [self._folder(load) for load in self.contents().loads if load.rows]
        if not paths:
            return empty_frame(self.spark, scan_schema)
        stored_df = (
            self.spark.read.schema(scan_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if footprint is None:
            return stored_df
        return footprint.restrict(
            stored_df.filter(footprint.covers_month("month")), self.time_column
        )


class UpsertTable(AppendOnlyTable):
    """A table whose upserts replace whole groups of rows, such as one park-day at a time.

    An upsert writes only the new rows and a ledger of the groups they replace. Superseded rows are filtered
    out at read time (merge-on-read), so upsert cost scales with the change, not with the table or month size.

    Compaction drops superseded rows. One that includes the oldest load therefore produces a full base snapshot for
    reads, and `merge_small_loads` runs one before the loads' size exceeds the largest by `MERGE_RATIO`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        group: Sequence[str],
        time_column: str | None = None,
    ):
        super().__init__(spark, path, schema, time_column)
        self.group = list(group)

    def upsert(
        self, df: DataFrame, load_name: str, groups: DataFrame | None = None
    ) -> int:
        """Replace all rows in `groups` with `df`. By default, replace the groups present in `df`."""
        replaced_df = (df if groups is None else groups).select(*self.group).distinct()
        return self.append(
            df, load_name, {"replaced": replaced_df} if self.loads() else None
        )

    def accumulate(
        self, increments_df: DataFrame, load_name: str, keys: Sequence[str]
    ) -> int:
        """Add `increments_df` to the stored rows with matching `keys`, once per `load_name`.

        All non-key columns must be additive.
        """
        if self.has(load_name):
            return 0
        if not self.loads():
            return self.append(increments_df, load_name)
        increments_df = materialize(increments_df, "sums")
        snapshot = self.pinned()
        footprint = BatchFootprint.of(increments_df, self.time_column)
        row_count = snapshot.stored_rows(footprint) + increments_df.count()
        groups_df = repartition_if_needed(
            increments_df.select(*self.group), self.group, row_count
        ).distinct()
        existing_df = snapshot._current(footprint, row_count).join(
            groups_df, self.group, "left_semi"
        )
        totals = [
            F.sum(column).alias(column)
            for column in self.schema.names
            if column not in keys
        ]
        return self.upsert(
            repartition_if_needed(
                existing_df.unionByName(increments_df), keys, row_count
            )
            .groupBy(*keys)
            .agg(*totals),
            load_name,
            groups_df,
        )

    def read(self, footprint: BatchFootprint | None = None) -> DataFrame:
        """Read the current rows: for each group, those from the latest load that replaced it.

        Parallelism scales with the number of rows scanned, so the work per task stays bounded.
        """
        snapshot = self.pinned()
        return snapshot._current(footprint, snapshot.stored_rows(footprint))

    def stored_rows(self, footprint: BatchFootprint | None = None) -> int:
        """Return an upper bound on the rows that `read` scans, including superseded rows.

        Rows within `footprint` are counted only for large tables; otherwise the manifest total is used.
        """
        total = sum(load.rows for load in self.contents().loads)
        return (
            total
            if footprint is None or total <= BULK_ROWS
            else self._scan(footprint.sized_for(total)).count()
        )

    def _current(self, footprint: BatchFootprint | None, row_count: int) -> DataFrame:
        footprint = footprint and footprint.sized_for(self.stored_rows())
        stored_df = self._scan(footprint)
        replaced_df = self._replaced()
        if replaced_df is not None:
            if footprint is not None:
                replaced_df = footprint.restrict(replaced_df, self.time_column)
            latest_loads_df = (
                repartition_if_needed(replaced_df, self.group, row_count)
                .groupBy(*self.group)
                .agg(F.max("load").alias("newest_load"))
            )
            stored_df = stored_df.join(latest_loads_df, self.group, "left").filter(
                "load >= ifnull(newest_load, load)"
            )
        return stored_df.select(*self.schema.names)

    def _replaced(self) -> DataFrame | None:
        return self.ledger("replaced", schemas.select_fields(self.schema, *self.group))

    def _as_one_load(self, oldest: bool) -> tuple[DataFrame, dict[str, DataFrame]]:
        df, ledgers = super()._as_one_load(oldest)
        if not oldest and (replaced_df := self._replaced()) is not None:
            ledgers["replaced"] = replaced_df.drop("load").distinct()
        return df, ledgers

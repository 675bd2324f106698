"""The fact table of observations."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from waitlens import folders
from waitlens.operators.dedupe import anti_join_loaded, anti_join_loaded_candidates
from waitlens.operators.filters import drop_incomplete
from waitlens.operators.footprint import BatchFootprint
from waitlens.operators.frames import empty_frame
from waitlens.operators.key_filters import (
    KEY_FILTER_SCHEMA,
    build_key_filters,
    possibly_stored,
)
from waitlens.schemas import BOOLEAN, TIMESTAMP, LONG, OBSERVATIONS, STRING, schema
from waitlens.scratch import materialize
from waitlens.sources.loads import AppendOnlyTable

# Ledgers that loaders write alongside their rows to avoid ingesting the same input twice.
LEDGER_SCHEMAS = {
    "files": schema(file_path=STRING),
    "snapshots": schema(snapshot_id=LONG, bad_payload=BOOLEAN),
    "synced": schema(
        archive=STRING,
        file_path=STRING,
        visit=LONG,
        size_bytes=LONG,
        last_line=LONG,
        status=STRING,
    ),
}
PARK_INDEX = schema(park_id=LONG, newest_reading=TIMESTAMP, stored_rows=LONG)


def _build_park_index(readings: DataFrame) -> DataFrame:
    by_park = drop_incomplete(readings, "park_id", "timestamp_utc").groupBy("park_id")
    return by_park.agg(
        F.max("timestamp_utc").alias("newest_reading"), count("*").alias("stored_rows")
    )


# The builder function and schema for each kind of index.
_INDEXES = {
    "parks": (_build_park_index, PARK_INDEX),
    "keys": (build_key_filters, KEY_FILTER_SCHEMA),
}


class FactTable(AppendOnlyTable):
    """Append-only table of readings for all parks: an optional historical dataset plus incremental loads."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, OBSERVATIONS, "timestamp_utc")

    @property
    def _history_note(self) -> str:
        return f"{self.path}/_history"

    def _folder_levels(self) -> tuple[str, ...]:
        return (
            ("month", "park_id")
            if folders.exists(self.spark, f"{self.path}/_by_park")
            else ("month",)
        )

    def _has_key_filters(self) -> bool:
        return folders.exists(self.spark, f"{self.path}/_key_filters")

    def _derive(self, kind: str, data_path: str) -> DataFrame:
        build_index, _ = _INDEXES[kind]
        return build_index(self.spark.read.schema(self.schema).parquet(data_path))

    def _indexes(self, data_path: str) -> dict[str, DataFrame]:
        return {
            kind: self._derive(kind, data_path)
            for kind in _INDEXES
            if kind != "keys" or self._has_key_filters()
        }

    def _history_index(self, kind: str) -> DataFrame:
        """Return an index over the history only, building and persisting it on first use."""
        history_path = folders.read_text_file(self.spark, self._history_note)
        path = f"{self.path}/_history_index/{kind}"
        _, index_schema = _INDEXES[kind]
        if history_path is None:
            return empty_frame(self.spark, index_schema)
        with suppress(FileExistsError), folders.Draft(self.spark, path) as staged:
            self._derive(kind, history_path).write.parquet(staged.path)
            staged.publish()
        return self.spark.read.schema(index_schema).parquet(path)

    def _index(self, kind: str) -> DataFrame:
        """Return the union of the index entries for the history and the loads."""
        history_entries = self._history_index(kind)
        load_entries = self.ledger(kind, history_entries.schema)
        return (
            history_entries
            if load_entries is None
            else history_entries.union(load_entries.drop("load"))
        )

    def park_index(self) -> DataFrame:
        """Return each park's `newest_reading` and timestamped row count (`stored_rows`) from the index alone."""
        by_park = self._index("parks").groupBy("park_id")
        return by_park.agg(
            F.max("newest_reading").alias("newest_reading"),
            F.sum("stored_rows").alias("stored_rows"),
        )

    def keep_key_filters(self) -> FactTable:
        """Enable Bloom filters over the keys of the history and of each future load, for use by `append_missing`.

        This suits tables whose incoming rows are mostly new. Existing loads get their filters when they are
        compacted, and are scanned as before until then.
        """
        if not self._has_key_filters():
            folders.write_text_file(self.spark, f"{self.path}/_key_filters", "")
        return self

    def file_by_park(self) -> FactTable:
        """Partition by park within each month, so that a single-park read skips other parks' files.

        This suits tables with large loads, and can only be enabled before the first load.
        """
        if "park_id" not in self._folder_levels():
            if self.loads():
                raise ValueError(
                    f"{self.path} already has loads that aren't filed by park"
                )
            folders.write_text_file(self.spark, f"{self.path}/_by_park", "")
        return self

    def start_from(self, history_path: str) -> FactTable:
        """Register the Parquet observations at `history_path` as the table's history. They are read in place."""
        registered_path = folders.read_text_file(self.spark, self._history_note)
        if registered_path is None:
            folders.write_text_file(self.spark, self._history_note, history_path)
        elif registered_path != history_path:
            raise ValueError(f"{self.path} already starts from {registered_path}")
        return self

    def read(
        self, footprint: BatchFootprint | None = None, without: str | None = None
    ) -> DataFrame:
        """Read the history and all loads except the one named `without`, optionally pruned to `footprint`."""
        scanned = self._scan(footprint)
        loaded = (
            scanned if without is None else scanned.filter(~self._in_load(without))
        ).select(*self.schema.names)
        history_path = folders.read_text_file(self.spark, self._history_note)
        if history_path is None:
            return loaded
        history = (
            self.spark.read.schema(self.schema)
            .parquet(history_path)
            .select(*self.schema.names)
        )
        return loaded.unionByName(
            history
            if footprint is None
            else footprint.restrict(history, self.time_column)
        )

    def read_current(self) -> DataFrame:
        """Read all loads, excluding the history."""
        return self.read_loads()

    def take_over(self, source: FactTable) -> None:
        """Take over from `source`, also inheriting its storage settings and history. The history is not moved."""
        if history_path := folders.read_text_file(self.spark, source._history_note):
            self.start_from(history_path)
        if "park_id" in source._folder_levels():
            self.file_by_park()
        if source._has_key_filters():
            self.keep_key_filters()
        super().take_over(source)

    def scan(
        self, park_id: int | None = None, local_date: date | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `park_id` and to rows within a day of `local_date`."""
        df = self.read(
            None if local_date is None else BatchFootprint.around(local_date)
        )
        return df if park_id is None else df.filter(col("park_id") == park_id)

    def missing(
        self, readings: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Return the readings whose key (park, ride, UTC second) is not yet in the table, preserving all columns.

        With `keep_key_filters`, only the park-days where a Bloom filter matches an incoming key are scanned.

        Without filters, a caller that has already looked up the readings can pass `existing` to skip the scan. It must
        contain the `park_id`, `ride_id` and `timestamp_utc` of every incoming reading already in the table, and no
        keys that are absent from the table.
        """
        incoming = materialize(readings, "offered")
        if self._has_key_filters():
            return self.pinned()._screened(incoming)
        return anti_join_loaded(
            incoming,
            self.read_near(incoming) if existing is None else existing,
            incoming.count(),
        )

    def append_missing(
        self, readings: DataFrame, load_name: str, existing: DataFrame | None = None
    ) -> int:
        """Append the readings that are `missing` from the table and return the number of rows appended."""
        return self.append(
            self.missing(readings.select(*self.schema.names), existing), load_name
        )

    def _screened(self, incoming: DataFrame) -> DataFrame:
        """Return the new readings in `incoming`, verifying Bloom filter matches against the stored rows."""
        footprint = BatchFootprint.of(incoming, self.time_column)
        candidates = materialize(
            possibly_stored(incoming, footprint.restrict(self._index("keys"), "day")),
            "suspects",
        )
        missing = anti_join_loaded_candidates(
            incoming, candidates, self.read_near(candidates), candidates.count()
        )
        if unindexed_loads := [
            load
            for load in self.contents().loads
            if load.rows and "keys" not in load.ledgers
        ]:
            missing = materialize(missing, "screened")
            return anti_join_loaded(
                missing, self.pinned(unindexed_loads)._scan(footprint), missing.count()
            )
        return missing

    def ledgers(self) -> dict[str, DataFrame]:
        """Return all ingestion ledgers recorded in this table, keyed by kind."""
        by_kind = {
            kind: self.ledger(kind, ledger_schema)
            for kind, ledger_schema in LEDGER_SCHEMAS.items()
        }
        return {
            kind: entries.drop("load")
            for kind, entries in by_kind.items()
            if entries is not None
        }

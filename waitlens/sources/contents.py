"""Manifests that list a table's loads. Every load includes a full manifest, so only the latest one is read."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from waitlens import folders

# Recent loads are compacted once their total row count exceeds this multiple of the largest among them.
MERGE_RATIO = 3
# Loads with at least this many rows are excluded from automatic compaction.
MAX_MERGE_ROWS = 50_000_000

MANIFEST_NAME = "_contents"
_FOLDER_LEVELS = ("rack", "shelf", "load")


def get_load_folder(load_number: int) -> str:
    """Return a load's path relative to its table. Each directory holds up to 100 loads to keep listings short."""
    return f"rack={load_number // 10_000:06d}/shelf={load_number // 100 % 100:02d}/load={load_number:010d}"


def format_batch_name(stream: str, batch_id: int) -> str:
    """Return the load name for a batch of `stream`, which must commit its batches in batch id order."""
    return f"{stream}@{batch_id}"


def parse_batch_name(name: str) -> tuple[str, int] | None:
    """Parse the output of `format_batch_name` into its stream and batch id. Return None for any other name."""
    stream, _, batch_id = name.partition("@")
    return (stream, int(batch_id)) if batch_id else None


@dataclass(frozen=True)
class Load:
    """A load's metadata: row count (`rows`), latest timestamp in microseconds (`newest`) and kinds of `ledgers`."""

    number: int
    name: str
    rows: int
    newest: int | None = None
    ledgers: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Contents:
    """A table's current `loads`, oldest first, and each stream's last committed batch id.

    It stays small: compaction limits the number of loads, and each stream needs one entry however long it runs.
    """

    loads: tuple[Load, ...] = ()
    last_batches: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, table_path: str) -> Contents:
        """Read the current manifest of the table at `table_path`."""
        latest_load_path = _find_latest_folder(spark, table_path, _FOLDER_LEVELS)
        if latest_load_path is None:
            if folders.matches(spark, f"{table_path}/load=*"):
                raise ValueError(
                    f"{table_path} has unshelved loads; start a new table from its rows"
                )
            return cls()
        data = json.loads(
            folders.read_text_file(spark, f"{latest_load_path}/{MANIFEST_NAME}")
        )
        return cls(tuple(Load(**load) for load in data["loads"]), data["last_batches"])

    def as_note(self) -> str:
        """Serialize the manifest to the JSON that `of` reads."""
        return json.dumps(asdict(self))

    @property
    def last_number(self) -> int:
        """The latest load number, or 0 if there are no loads."""
        return self.loads[-1].number if self.loads else 0

    @property
    def newest(self) -> int | None:
        """The maximum timestamp across all loads, in microseconds."""
        return max(
            (load.newest for load in self.loads if load.newest is not None),
            default=None,
        )

    def with_load(self, load: Load, replace_count: int = 0) -> Contents:
        """Return a new manifest with `load` appended in place of the latest `replace_count` loads."""
        batch = parse_batch_name(load.name)
        retained_loads = self.loads[: len(self.loads) - replace_count]
        return Contents(
            (*retained_loads, load),
            {**self.last_batches, **dict([batch] if batch else [])},
        )

    def due_for_merge(self) -> tuple[Load, ...]:
        """Return the longest suffix of `loads`, if any, with over `MERGE_RATIO` times the rows of its largest load.

        Each compaction therefore moves a row into a load at least that many times larger, so both write
        amplification and the number of loads grow logarithmically with table size.
        """
        to_compact, total_rows, max_rows = (), 0, 1
        for count, load in enumerate(reversed(self.loads), start=1):
            if load.rows >= MAX_MERGE_ROWS:
                break
            total_rows = total_rows + max(load.rows, 1)
            max_rows = max(max_rows, load.rows)
            if total_rows > MERGE_RATIO * max_rows:
                to_compact = self.loads[-count:]
        return to_compact


def _find_latest_folder(
    spark: SparkSession, parent: str, levels: tuple[str, ...]
) -> str | None:
    """Return the last directory at the deepest of `levels`, skipping parents left empty by an interrupted write."""
    if not levels:
        return parent
    children = reversed(folders.matches(spark, f"{parent}/{levels[0]}=*"))
    return next(
        filter(
            None, (_find_latest_folder(spark, child, levels[1:]) for child in children)
        ),
        None,
    )

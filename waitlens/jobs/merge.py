"""Merge the many small loads that streams and deliveries write to a table."""

from __future__ import annotations

from waitlens import folders
from waitlens.reports import Report, report
from waitlens.sources.loads import AppendOnlyTable


def merge_in_place(table: AppendOnlyTable) -> Report:
    """Merge the table's most recent small loads in place, as streams do after every batch.

    Large loads aren't rewritten, and the table path doesn't change. The report lists the `load_folders` that
    are still in use. Superseded directories are retained for in-flight readers until their owner expires them.
    """
    return report(
        "merge_in_place",
        {
            "loads_merged": table.merge_small_loads(),
            "load_folders": table.load_folders(),
        },
    )


def merge_loads(table: AppendOnlyTable, output_path: str) -> Report:
    """Rewrite `table` to `output_path` as a single load, producing a replacement for the old table.

    Current rows are copied unchanged; rows superseded by an upsert are dropped. The new table inherits the old
    one's ledgers and load names, so backfills, streams and redeliveries that switch to it don't reprocess any
    input. The output is published atomically and `table` is never modified, so an interrupted merge can be rerun.
    Stop the table's writer first: a load missing from the output raises an error.
    """
    if not folders.exists(table.spark, output_path):
        with folders.Draft(table.spark, output_path) as staging:
            table.at(staging.path).take_over(table)
            staging.publish()
    merged_table = table.at(output_path)
    loads = table.loads()
    row_count = merged_table.read_current().count()
    if not merged_table.took_over(table):
        raise RuntimeError(
            f"{output_path} doesn't hold all loads of {table.path}; has that grown since?"
        )
    return report("merge_loads", {"loads_merged": len(loads), "rows": row_count})

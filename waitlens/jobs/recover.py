"""Resolve ride ids for a source that only has names, for parks or years that the ride list doesn't cover."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waitlens.operators.adapters import to_curated_layout, filter_identified_split_rows
from waitlens.operators.aliases import with_display_name
from waitlens.operators.rides import (
    count_names,
    learn_ride_dictionary,
    resolve_ride_id,
    unmatched_names,
)
from waitlens.reports import Report, report
from waitlens.scratch import materialize


def recover_with_learned_ids(
    api_dump: DataFrame, split_export: DataFrame, aliases: DataFrame
) -> tuple[DataFrame, Report]:
    """Convert `split_export` to the curated layout, using ride ids learned from `api_dump`.

    Rows without a matching id are dropped; the report counts them and lists their names.
    """
    named_df = with_display_name(split_export, aliases)
    ride_ids_df = materialize(
        resolve_ride_id(count_names(named_df), learn_ride_dictionary(api_dump)),
        "learned-ids",
    )
    unmatched_df = unmatched_names(ride_ids_df)
    totals_df = unmatched_df.selectExpr(
        "ifnull(sum(row_count), 0) AS rows_without_id", "count(*) AS unmatched_names"
    )
    job_report = report(
        "recover_with_learned_ids",
        totals_df.first().asDict(),
        unmatched_names=lambda: unmatched_df,
    )
    return (
        to_curated_layout(
            filter_identified_split_rows(
                named_df.join(ride_ids_df, ["park_id", "name"])
            )
        ),
        job_report,
    )

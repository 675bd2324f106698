"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    ifnull,
    lit,
    make_valid_utf8,
    md5,
    regexp_extract_all,
    struct,
    unhex,
    xxhash64,
)

from waitlens.scratch import materialize

# Java's regex engine uses a lookup table for explicitly listed characters, which is faster than a range check.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
_INPUT_PREFIX = "input_"

# Parquet options for rows with one array element per token. Small row groups bound the reader's memory use.
LONG_ARRAY_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.dictionary.page.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def whole_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(ifnull(col("text").cast("string"), lit("")))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of the text, for identifying exact duplicates."""
    return unhex(md5(whole_text()))


def row_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents even with null or reused ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(whole_text()).alias("text_hash"),
    )


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def prefix_input_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Prefix the input columns to avoid name collisions with intermediate columns, and add `extra_columns`."""
    prefixed_columns = [
        _quoted_col(name).alias(_INPUT_PREFIX + name) for name in docs.columns
    ]
    return docs.select(
        *prefixed_columns,
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def restore_input_columns(df: DataFrame, *output_names: str) -> DataFrame:
    """Undo `prefix_input_columns` and append the `output_names` columns, replacing input columns of the same name."""
    input_names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    passthrough_names = [
        name for name in input_names if name.lower() not in output_names
    ]
    return df.select(
        *[_quoted_col(_INPUT_PREFIX + name).alias(name) for name in passthrough_names],
        *output_names,
    )


def settle(
    df: DataFrame, label: str, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize the result of a large shuffle and trigger JVM garbage collection to free its shuffle files.

    Spark deletes shuffle files once their plan is garbage collected, but by default it only requests a GC every
    30 minutes. It also keeps a reference to the most recent job, so a trivial job is run before the GC.
    """
    materialized_df = materialize(df, label, layout=write_options)
    materialized_df.isEmpty()
    df.sparkSession._jvm.System.gc()
    return materialized_df


def skew_join_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` with a per-`join_key` aggregate in a way that lets Spark split skewed keys across tasks.

    Skew join optimization only applies when both sides come directly from a shuffle, so the aggregate is materialized
    first. It grows with the corpus, so it is never broadcast.
    """
    return df.join(
        materialize(summary_df, f"by-{join_key}").hint("merge"), join_key, how
    )


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast `model` with its class definitions, so executors don't need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))

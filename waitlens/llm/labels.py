"""Convert manually annotated labels into training targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def aggregate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Average the 0/1 labels in `label_col` into one `label` per `doc_id`. Null ids and labels are ignored."""
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))

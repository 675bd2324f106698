"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. Every stage
preserves its input columns, whatever their names; only the last adds columns, those of `assign_shards`. No stage
modifies or truncates text, all columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.llm.decontamination import drop_contaminated, find_leaks
from waitlens.llm.documents import settle
from waitlens.llm.mixing import mix_sources
from waitlens.llm.near_duplicates import drop_near_duplicates
from waitlens.llm.plans import fit_quality_model, read_table, default_mix_config
from waitlens.llm.quality_classifier import filter_by_quality
from waitlens.llm.sharding import assign_shards


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no words or rejected by a classifier trained on `labels`. Duplicate rows get the same result."""
    return filter_by_quality(docs, fit_quality_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the lowest-id row in each cluster of texts connected by at least 80% shingle similarity."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a `benchmark` item. Empty and null texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row at most twice so that every source, including null, reaches its target weight."""
    return mix_sources(docs, default_mix_config())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and cluster the rows by shard. Copies of a document get the same shard."""
    return assign_shards(docs).hint("rebalance", "shard").sortWithinPartitions("shard")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = settle(stage_fn(spark, docs, sf_dir), stage_name)
    return docs

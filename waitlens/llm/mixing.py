"""Mix sources to target weights by upsampling or downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from waitlens.llm.documents import (
    WORD_PATTERN,
    row_key,
    prefix_input_columns,
    restore_input_columns,
    whole_text,
)
from waitlens.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for weighted source sampling.

    The word budget, `budget` times the corpus word count, is allocated to sources in proportion to `weight`, an
    expression over `source` and `source_size`. Each source's sampling rate is capped at `max_rate`.

    At a given rate, a document's copy count depends only on the document and the seed. A few long documents can make
    a small source miss its target. With multiple `seeds`, each source uses the seed whose sample is closest to its
    target (the lowest seed on a tie), so its documents are no longer sampled independently.
    """

    weight: Column
    budget: float = 1.0
    max_rate: float = 4.0
    seeds: Sequence[int] = (0,)


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build a weight expression from a mapping of source names to weights. The key None matches a null source."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Build a weight expression that assigns `cycle` round-robin to sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return get(lit([float(weight) for weight in cycle]), source_index % len(cycle))


def source_rates(
    source_sizes: DataFrame, weight: Column, budget: float, max_rate: float
) -> DataFrame:
    """Add `target` and `rate` to a DataFrame with one row per `source` and its `source_size`.

    Allocates `budget` times the total size to sources by weight. Each target is capped at `max_rate` times the source
    size, and the excess is redistributed to the other sources. Sources without a positive weight get a target of 0.

    This is water-filling, solved without iteration. Sources reach their caps in order of cap-to-weight ratio.
    Assuming the first k are capped gives a candidate level (words per unit of weight) for the rest, and the true
    level is the maximum over all k.
    """
    weighted = source_sizes.withColumn("weight", greatest(weight, lit(0.0))).withColumn(
        "ceiling",
        when(col("weight") > 0, col("source_size") * float(max_rate)).otherwise(0.0),
    )
    window = Window.orderBy(try_divide("ceiling", "weight"), "source")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = budget * F.sum("source_size").over(full_window) - (
        F.sum("ceiling").over(running_window) - col("ceiling")
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    levels = weighted.withColumn("level", try_divide(remaining_words, remaining_weight))
    targets = levels.withColumn(
        "target", least("ceiling", col("weight") * F.max("level").over(full_window))
    )
    return targets.select(
        *source_sizes.columns,
        "target",
        zeroifnull(try_divide("target", "source_size")).alias("rate"),
    )


def _sample_copy_count(seed: Column) -> Column:
    """Round `rate` stochastically: take its floor and add one with probability equal to its fractional part."""
    uniform = shiftrightunsigned(xxhash64("identity", seed.cast("long")), 11) / float(
        1 << 53
    )
    return floor("rate") + (uniform < col("rate") % 1).cast("long")


def _with_best_seed(
    doc_sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Add to `rates` the `seed` that minimizes the gap between each source's sampled word count and its target."""
    seed_errors = [
        struct(
            F.abs(
                F.sum(col("size") * _sample_copy_count(lit(seed))) - col("target")
            ).alias("miss"),
            lit(seed).alias("seed"),
        )
        for seed in seeds
    ]
    by_source = doc_sizes.join(rates, "key").groupBy(*rates.columns)
    return by_source.agg(array_min(array(*seed_errors))["seed"].alias("seed"))


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    sized_docs = prefix_input_columns(
        docs,
        key=struct(col("source").cast("string").alias("source")),
        size=regexp_count(whole_text(), lit(WORD_PATTERN)).cast("long"),
        identity=xxhash64(row_key()),
    )
    has_single_seed = len(config.seeds) == 1
    doc_sizes = sized_docs.select("key", "size", "identity")
    doc_sizes = (
        doc_sizes if has_single_seed else materialize(doc_sizes, "document-sizes")
    )
    source_sizes = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("key.source"))
    )
    rates = materialize(
        source_rates(source_sizes, config.weight, config.budget, config.max_rate).drop(
            "source"
        ),
        "source-rates",
    )
    if has_single_seed:
        seeded_rates = rates.withColumn("seed", lit(config.seeds[0]))
    else:
        seeded_rates = materialize(
            _with_best_seed(doc_sizes, rates, config.seeds), "source-seeds"
        )
    return sized_docs.join(seeded_rates, "key", "left").withColumn(
        "copies", _sample_copy_count(col("seed"))
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add `copies`, the number of times `mix_sources` emits each document.

    Also adds the document's `size` in words, and its source's `source_size`, `target` and `rate`. Input columns with
    these names are overwritten.
    """
    return restore_input_columns(
        _sample_documents(docs, config),
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample `docs` so that each source's word count approximates its target. Row contents are unchanged.

    Each document is emitted floor(rate) times, plus once more if a seeded hash of its id and text falls below the
    fractional part of the rate. The result is therefore deterministic, regardless of input partitioning.

    A null source is treated as a source of its own. Empty and null texts have size 0, and sources with no words are
    dropped. Duplicate rows all count towards the source size and get the same copy count. Rows with a null id are
    sampled by their text. Long texts are never truncated. Empty input returns an empty DataFrame. Only the per-source
    table is sorted in a single partition.
    """
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return restore_input_columns(
        _sample_documents(docs, config).withColumn("copy", exploded_copies)
    )

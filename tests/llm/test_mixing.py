"""Test per-source targets against iterative redistribution, and the resulting document copy counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.helpers import create_df, rows, values
from tests.llm.helpers import DOCUMENT_SCHEMA, collect_by_id
from waitlens.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    source_rates,
)
from waitlens.llm.plans import default_mix_config


def expected_mixture_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Compute the default config's targets by capping sources and redistributing the excess until all are within their cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def sampling_tolerance(sizes: list[int], rate: float) -> float:
    """Return 3.5 standard deviations of the sampled word count, assuming one Bernoulli trial per document."""
    return (
        3.5 * math.sqrt(rate % 1 * (1 - rate % 1) * sum(size**2 for size in sizes))
        + 1e-6
    )


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_iterative_redistribution(seed):
    rng = random.Random(seed)
    sources = [None, "", "B", "a", "src10", "src2", "é", "～", "😀", "z", "zz"]
    sizes = {source: rng.choice([0, 10, 10, 500, 4000, 90_000]) for source in sources}
    rates_df = source_rates(
        create_df("source string, source_size bigint", *sizes.items()),
        cyclic_weights((5, 2, 1)),
        1.5,
        2,
    )
    assert dict(rows(rates_df, "source", "target")) == pytest.approx(
        expected_mixture_targets(sizes)
    )


def test_named_weights_cap_at_max_rate_when_budget_is_unreachable():
    sizes_df = create_df(
        "source string, source_size bigint", ("a", 100), (None, 50), ("unlisted", 850)
    )
    rates_df = source_rates(
        sizes_df, named_weights({"a": 1, None: 3}), budget=1.0, max_rate=4
    )
    assert rows(rates_df, "source", "target", "rate") == [
        (None, 200, 4),
        ("a", 400, 4),
        ("unlisted", 0, 0),
    ]


@pytest.fixture(scope="module")
def docs():
    sources = ["hot"] * 6 + ["b", "b", "c", None]
    return create_df(
        DOCUMENT_SCHEMA,
        *[(n, "word " * (n % 37), "en", sources[n % 10]) for n in range(4000)],
    )


def test_mix_matches_planned_copies_and_meets_targets_within_tolerance(docs):
    plan_rows = plan_mix(docs, default_mix_config()).collect()
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        for row in plan_rows
    )
    for source, target in {(row.source, row.target) for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.source == source]
        tolerance = sampling_tolerance(
            [row.size for row in source_rows], source_rows[0].rate
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, abs=tolerance
        )
    mixed_df = mix_sources(docs.repartition(7), default_mix_config())
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        {row.doc_id: row.copies for row in plan_rows}
    )


def test_extra_copy_probability_equals_fractional_part_of_rate(docs):
    hot_df = docs.filter("source = 'hot'")
    weight = named_weights({"hot": 1})
    first, second = (
        collect_by_id(plan_mix(hot_df, MixConfig(weight, 2.3, seeds=[seed])), "copies")
        for seed in (1, 2)
    )
    assert set(first.values()) == {2, 3}
    assert sum(first.values()) / len(first) == pytest.approx(2.3, abs=0.03)
    assert sum(first[n] == second[n] == 3 for n in first) / len(first) == pytest.approx(
        0.09, abs=0.03
    )


def test_copy_count_is_independent_of_other_documents_at_fixed_rate(docs):
    hot_df = docs.filter("source = 'hot'")
    all_copies, subset_copies = (
        collect_by_id(plan_mix(df, default_mix_config()), "copies")
        for df in (hot_df, hot_df.filter("doc_id % 7 > 0"))
    )
    assert subset_copies.items() < all_copies.items() and set(
        subset_copies.values()
    ) == {1, 2}


def test_seed_search_is_within_one_percent_of_target_and_breaks_ties_by_lowest_seed(
    docs,
):
    plan_rows = plan_mix(docs, replace(default_mix_config(), seeds=range(16))).collect()
    for source, target in {(row.source, row.target) for row in plan_rows}:
        assert sum(
            row.size * row.copies for row in plan_rows if row.source == source
        ) == pytest.approx(target, rel=0.01)
    # At a rate of 1.5, a one-word corpus misses its target by 0.5 for every seed, so all seeds tie.
    tied_df = create_df(
        DOCUMENT_SCHEMA, *[(n, "word" * (n == 0), "en", "web") for n in range(50)]
    )
    multi_seed_df, lowest_seed_df = (
        plan_mix(tied_df, replace(default_mix_config(), seeds=seeds))
        for seeds in ([9, 4, 7], [4])
    )
    assert rows(multi_seed_df) == rows(lowest_seed_df)

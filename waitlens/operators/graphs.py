"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to the shared scratch directory, which truncates lineage and limits recomputation
after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    ifnull,
    least,
    lit,
    struct,
    xxhash64,
)

from waitlens.scratch import materialize


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """For each `node`, choose the node with the lowest seeded hash among itself and its neighbours."""

    def rank_node(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(expr("min(offer).node AS representative"))


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined_df = df.join(
        representatives.withColumnRenamed("node", column), column, "left"
    )
    return joined_df.withColumn(column, ifnull("representative", column)).drop(
        "representative"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered_edges.distinct(), "edges")


def label_connected_components(
    df: DataFrame, column: str, edges: DataFrame
) -> DataFrame:
    """Replace each node in `column` with the label of its connected component.

    `edges` has the columns `a` and `b` and is undirected. Isolated nodes keep their original value.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into a neighbour, which removes a constant fraction of the nodes
    per iteration. It needs only aggregations and equi-joins, so high-degree nodes are not a bottleneck.
    """
    edges = _normalize_edges(edges)
    seed = 0
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed), "representatives"
        )
        df = _relabel(df, column, representatives)
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", representatives), "b", representatives)
        )
        seed += 1
    return df


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `source` to the end of its chain by following `target` links transitively.

    `edges` has one row per source; a self-loop terminates a chain. The result has a row for every other `source`,
    with a `loops` flag and, unless it leads to a cycle, the final `target` and the number of `hops` to it.

    Pointer jumping doubles the distance covered in each iteration. Once an iteration resolves no new chains,
    the remaining ones lead to cycles.
    """
    non_self_edges = edges.filter("source != target")
    non_terminal_nodes = non_self_edges.selectExpr(
        "source AS target", "true AS continues"
    )
    first_hop = non_self_edges.join(non_terminal_nodes, "target", "left")
    chains = materialize(
        first_hop.selectExpr(
            "source", "target", "1L AS hops", "continues IS NULL AS ended"
        ),
        "chains",
    )
    previous_count = None
    unresolved_count = chains.filter("NOT ended").count()
    while unresolved_count not in (0, previous_count):
        successors = chains.selectExpr(
            "source AS target", "struct(target, hops, ended) AS onward"
        )
        extended_chains = chains.join(successors, "target", "left").selectExpr(
            "source",
            "ifnull(onward.target, target) AS target",
            "hops + ifnull(onward.hops, 0) AS hops",
            "ended OR onward.ended AS ended",
        )
        chains = materialize(extended_chains, "chains")
        previous_count = unresolved_count
        unresolved_count = chains.filter("NOT ended").count()
    return chains.selectExpr(
        "source",
        "if(ended, target, NULL) AS target",
        "if(ended, hops, NULL) AS hops",
        "NOT ended AS loops",
    )

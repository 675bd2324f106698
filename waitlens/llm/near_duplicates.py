"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Exact duplicates collapse into one node, and MinHash LSH assigns similar nodes to shared buckets.
2. Each bucket yields a star graph of candidate pairs between its most central member and the others, so the number
   of comparisons is linear in the bucket size. Every candidate is verified against the full shingle sets.
3. Two members may be similar to each other but not to the centre. For nodes that the stars leave unresolved, an
   exact prefix-filter search on the rarest shingles finds the remaining links.
4. If even the rarest shingles are frequent, that search would generate a quadratic number of pairs. Those nodes are
   compared within their buckets instead, after splitting oversized buckets; see `crowds`.
5. The groups are the connected components of the resulting graph.

No bucket or group is ever collected into a single task: every step is an aggregation or an equi-join.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    floor,
    ifnull,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from waitlens.llm import minhash, tokens
from waitlens.llm.crowds import split_buckets
from waitlens.llm.documents import (
    skew_join_summary,
    settle,
    text_digest,
    prefix_input_columns,
    restore_input_columns,
)
from waitlens.operators.graphs import label_connected_components
from waitlens.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent` percent.

    `miss_rate` is the probability that a pair exactly at the threshold shares no bucket; it determines the number of
    LSH bands. A shingle or bucket shared by more than `crowd` unconnected texts is split rather than searched
    exhaustively. For those texts, the miss rate rises to at most about 3 in 10,000.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6
    crowd: int = 1024

    def __post_init__(self) -> None:
        if not 60 <= self.percent <= 100:
            raise ValueError(
                "percent must be from 60 to 100; lower limits would need hundreds of bands"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with `overlap` shingles in common meet the similarity threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size + other_size
        )


def _build_text_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a `node` id to each distinct text, with its `digest`, `first_id` (lowest id), `n_shingles` and `buckets`."""
    num_bands = minhash.compute_num_bands(
        similarity.percent / 100, similarity.miss_rate
    )
    probe_order = minhash.build_probe_order(num_bands * minhash.BAND_ROWS)
    shingle_size = similarity.shingle_words
    sketch = tokens.map_texts(
        lambda texts: minhash.sketch(texts, shingle_size, probe_order),
        "n_shingles bigint, buckets array<bigint>",
    )
    by_digest = docs.select(
        text_digest().alias("digest"), "doc_id", sketch.alias("sketch")
    ).groupBy("digest")
    texts = by_digest.agg(
        F.min("doc_id").alias("first_id"), first("sketch").alias("sketch")
    )
    return materialize(
        texts.select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "sketch.*",
        ),
        "texts",
    )


def _build_star_edges(texts: DataFrame) -> DataFrame:
    """Build a star graph for each `bucket`, with an edge from every other `node` to the bucket's `centre`.

    The centre is the member with the highest `pull`, its number of bucket collisions across all bands. In a cluster of
    edited copies this is the original, which has the most links.
    """
    members = texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg((count("*") - 1).alias("mates"))
        .filter("mates > 0")
    )
    collision_count = F.sum("mates").over(Window.partitionBy("node"))
    members = skew_join_summary(members, shared_buckets, "bucket").withColumn(
        "pull", collision_count
    )
    members = settle(members.drop("mates"), "bucket-members")
    centres = members.groupBy("bucket").agg(
        F.max(struct("pull", col("node").alias("centre"))).alias("top")
    )
    star_edges = skew_join_summary(members, centres, "bucket").select(
        "bucket", "node", "top.*"
    )
    return materialize(star_edges.filter("node != centre"), "stars")


def _build_shingle_sets(
    docs: DataFrame, texts: DataFrame, star_edges: DataFrame, size: int
) -> DataFrame:
    """Compute the `shingles` and `parity` sketch of each `node` that appears in `star_edges`."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(batch, size)
        return pa.StructArray.from_arrays(
            [tokens.to_list_array(*sets), minhash.compute_parity_sketches(*sets)],
            ["shingles", "parity"],
        )

    nodes = star_edges.select(explode(array("node", "centre")).alias("node")).distinct()
    # Never broadcast the candidates, since they grow with the corpus. A shuffle hash join avoids sorting the texts.
    candidate_digests = (
        texts.select("node", "digest").join(nodes, "node").hint("shuffle_hash")
    )
    candidate_texts = (
        docs.select(text_digest().alias("digest"), "text")
        .join(candidate_digests, "digest")
        .dropDuplicates(["node"])
    )
    sets = candidate_texts.select(
        "node",
        tokens.map_texts(
            shingle_batch, "shingles array<bigint>, parity array<bigint>"
        ).alias("set"),
    )
    return settle(sets.select("node", "set.*"), "shingle-sets")


def _confirm(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate node pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold."""
    sets = sets.select("node", "shingles")
    pairs = candidates.join(sets.toDF("a", "set_a"), "a").join(
        sets.toDF("b", "set_b"), "b"
    )
    sizes = [F.size(col_name).cast("long") for col_name in ("set_a", "set_b")]
    is_similar = similarity.reached(F.size(array_intersect("set_a", "set_b")), *sizes)
    return settle(pairs.filter(is_similar).select(*candidates.columns), "links")


def _with_hub(rows: DataFrame, node_col: str, hubs: DataFrame, name: str) -> DataFrame:
    """Add column `name` with the hub of `node_col`: the centre it is linked to, or the node itself if there is none.

    Nodes with the same hub are in the same connected component.
    """
    return rows.join(hubs.toDF(node_col, name), node_col, "left").withColumn(
        name, ifnull(name, node_col)
    )


def _find_unresolved_nodes(star_edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return the `node` and `hub` of each star leaf that shares its bucket with a leaf from a different hub."""
    leaves = _with_hub(star_edges.select("bucket", "node"), "node", hubs, "hub")
    multi_hub_buckets = (
        leaves.groupBy("bucket")
        .agg((F.min("hub") < F.max("hub")).alias("mixed"))
        .filter("mixed")
    )
    return (
        skew_join_summary(leaves, multi_hub_buckets, "bucket", "left_semi")
        .select("node", "hub")
        .distinct()
    )


def _get_prefix_shingles(
    nodes: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's prefix: every `shingle` that could be the rarest it shares with a similar node in `nodes`.

    `reach` counts that shingle and the node's more frequent ones, which is an upper bound on the pair's overlap.
    Boilerplate shingles have a low `reach`, unless the text is mostly boilerplate.
    """
    node_shingles = sets.join(nodes, "node", "left_semi").select(
        "node", explode("shingles").alias("shingle")
    )
    shared_shingles = node_shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = skew_join_summary(node_shingles, shared_shingles, "shingle").withColumn(
        "reach", row_number().over(frequency_window)
    )
    prefix_shingles = ranked.join(nodes, "node").filter(
        100 * col("reach").cast("long") >= similarity.percent * col("size")
    )
    return settle(prefix_shingles.drop("count"), "rarest-shingles")


def _may_be_linked(similarity: SimilarityConfig) -> Column:
    """Check whether a pair can meet the threshold, given the Hamming distance between `parity` and `other_parity`."""
    hamming_distance = sum(
        expr(f"bit_count(parity[{i}] ^ other_parity[{i}])")
        for i in range(minhash.PARITY_WORDS)
    )
    sizes = col("size"), col("other_size")
    return similarity.reached(
        least(*sizes, floor((sum(sizes) - hamming_distance) / 2)), *sizes
    )


def _find_prefix_filter_pairs(
    prefix_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return node pairs from different hubs that pass the positional prefix filter (Xiao et al., 2008).

    Each node is first joined to the distinct (shingle, hub, size) keys, which avoids self-joining a large cluster.
    """
    size = col("size")
    other_size = col("other_size")
    smaller_side = prefix_shingles.filter(
        similarity.reached(col("reach"), size, size)
    ).selectExpr(
        "shingle",
        "node AS b",
        *[f"{name} AS other_{name}" for name in ("hub", "size", "reach", "parity")],
    )
    join_keys = ["shingle", "other_hub", "other_size"]
    candidates = prefix_shingles.join(
        smaller_side.select(*join_keys).distinct(), "shingle"
    ).filter("hub != other_hub AND other_size <= size")
    candidates = candidates.filter(similarity.reached(col("reach"), size, other_size))
    pairs = candidates.join(smaller_side, join_keys).filter(
        similarity.reached(col("other_reach"), size, other_size)
    )
    return (
        pairs.filter("other_size < size OR b < node")
        .filter(_may_be_linked(similarity))
        .selectExpr("node AS a", "b")
    )


def _find_bucket_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Self-join buckets of bounded size and return node pairs from different hubs that pass the parity filter."""
    aliased_cols = [f"{name} AS other_{name}" for name in ("hub", "size", "parity")]
    other_members = members.selectExpr("bucket", "node AS b", *aliased_cols)
    pairs = members.join(other_members, "bucket").filter(
        "b < node AND hub != other_hub"
    )
    return pairs.filter(_may_be_linked(similarity)).selectExpr("node AS a", "b")


def _find_remaining_candidates(
    nodes: DataFrame,
    star_edges: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return candidate pairs among unresolved `nodes`. Oversized buckets that can't be split fall back to exact search."""
    prefix_shingles = _get_prefix_shingles(nodes, sets, similarity)
    hub_counts = prefix_shingles.groupBy("shingle").agg(
        count_distinct("hub").alias("hubs")
    )
    hot_shingles = materialize(
        hub_counts.filter(col("hubs") > similarity.crowd), "common-shingles"
    )
    if hot_shingles.isEmpty():
        return _find_prefix_filter_pairs(prefix_shingles, similarity).distinct()
    hot_prefix_shingles = prefix_shingles.join(hot_shingles, "shingle", "left_semi")
    hot_nodes = materialize(
        hot_prefix_shingles.select("node", "hub").distinct(), "crowded-nodes"
    )
    members = star_edges.select("bucket", "node").join(hot_nodes, "node")
    member_sets = sets.join(hot_nodes, "node", "left_semi")
    small_buckets, oversized_buckets = split_buckets(
        members, member_sets, similarity.percent / 100, similarity.crowd
    )
    search_shingles = prefix_shingles.join(
        hot_shingles, "shingle", "left_anti"
    ).unionByName(hot_prefix_shingles.join(oversized_buckets, "node", "left_semi"))
    bucket_pairs = _find_bucket_pairs(
        small_buckets.drop("hub").join(nodes, "node"), similarity
    )
    return (
        _find_prefix_filter_pairs(
            materialize(search_shingles, "searched-shingles"), similarity
        )
        .union(bucket_pairs)
        .distinct()
    )


def _find_connected_components(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Label each linked `node` with its component as `group`. Stars are contracted first to reduce the edge count."""
    hub_links = materialize(
        _with_hub(_with_hub(links, "a", hubs, "hub_a"), "b", hubs, "hub_b"), "hub-links"
    )
    nodes = hub_links.selectExpr(
        "stack(2, a, hub_a, b, hub_b) AS (node, group)"
    ).distinct()
    return label_connected_components(
        nodes, "group", hub_links.selectExpr("hub_a AS a", "hub_b AS b")
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per distinct text, with `digest`, `n_shingles`, `component_id` and `leads`.

    `component_id` is the lowest id in the group, or null if all ids are null. `leads` marks the group's canonical
    text, which is the one with that id. If several texts share the id, the lowest digest breaks the tie.
    """
    texts = _build_text_nodes(docs, similarity)
    star_edges = _build_star_edges(texts)
    sets = _build_shingle_sets(docs, texts, star_edges, similarity.shingle_words)
    star_links = _confirm(
        star_edges.selectExpr("node AS a", "centre AS b", "pull").distinct(),
        sets,
        similarity,
    )
    hubs = materialize(
        star_links.groupBy("a").agg(F.max(struct("pull", "b"))["b"].alias("hub")),
        "hubs",
    )

    unresolved = _find_unresolved_nodes(star_edges, hubs).join(
        texts.selectExpr("node", "n_shingles AS size"), "node"
    )
    unresolved = materialize(
        unresolved.join(sets.select("node", "parity"), "node"), "unsettled"
    )
    remaining_links = _confirm(
        _find_remaining_candidates(unresolved, star_edges, sets, similarity),
        sets,
        similarity,
    )

    components = _find_connected_components(
        star_links.drop("pull").unionByName(remaining_links), hubs
    )
    sort_key = struct(col("first_id").isNull().alias("nameless"), "first_id", "digest")
    components = materialize(
        components.join(texts, "node").select(
            "node", "group", sort_key.alias("member")
        ),
        "groups",
    )
    with_canonical = skew_join_summary(
        components,
        components.groupBy("group").agg(F.min("member").alias("leader")),
        "group",
    )
    grouped = texts.join(with_canonical, "node", "left").withColumn(
        "leader", ifnull("leader", sort_key)
    )
    return grouped.selectExpr(
        "digest",
        "n_shingles",
        "leader.first_id AS component_id",
        "leader.digest = digest AS leads",
    )


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the lowest id in the group) and `kept` (whether the document has that id).

    Null texts and texts without words have no shingles and are never linked. A document with a null id joins its
    group, but is `kept` only if every id in the group is null. Duplicate rows get the same result. Shingle sets cover
    the full text, regardless of length, and the similarity threshold is inclusive. Input columns with the same names
    as the output columns are overwritten. Empty input returns an empty DataFrame.
    """
    df = prefix_input_columns(docs, digest=text_digest(), id=col("doc_id")).join(
        group_near_duplicates(docs, similarity), "digest"
    )
    df = df.withColumn("component_id", expr("if(n_shingles = 0, id, component_id)"))
    return restore_input_columns(
        df.withColumn("kept", expr("id <=> component_id")),
        "n_shingles",
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one unmodified row per near-duplicate group: the one with the lowest id.

    Rows with the same id and text are reduced to one. Texts without words are never grouped, so they are all kept.
    """
    df = prefix_input_columns(
        docs, key=struct(text_digest().alias("digest"), col("doc_id").alias("id"))
    )
    grouped = df.select("key", "key.*").join(
        group_near_duplicates(docs, similarity), "digest"
    )
    duplicate_keys = (
        grouped.filter("n_shingles > 0 AND NOT (leads AND id <=> component_id)")
        .select("key")
        .distinct()
    )
    return restore_input_columns(
        df.dropDuplicates(["key"]).join(
            settle(duplicate_keys, "near-duplicates"), "key", "left_anti"
        )
    )

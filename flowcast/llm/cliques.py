"""Clique detection for large groups of near duplicates, without all-pairs comparison.

Texts in oversized buckets are assigned to *candidate groups* (the ``crowd`` column). The most
representative texts in a group are its *pivots*, and the shingles that most pivots contain form its
*centroid*. Each text is compared with the centroid once. Two texts that each contain nearly all of
the centroid and little else must overlap, so those close enough to it form a *clique*, in which
every pair meets the similarity threshold.

Less similar texts that match a pivot in the clique form its *fringe*. They are in the same
connected component regardless of their other edges, so their pairs matter only for counting edges.

The guarantee holds for any centroid. A poor grouping or centroid only leaves more texts to compare
pairwise.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.shingles import Shingles
from flowcast.llm.tables import get_shuffle_partitions, materialize
from flowcast.llm.tiles import (
    LEFT,
    RIGHT,
    assign_salted_blocks,
    map_each_tile,
    join_node_texts,
)

_NUM_PIVOTS = 9


def _assign_candidate_groups(
    skewed_nodes: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Add each node's group id, ``crowd``: the most frequent leader among its oversized buckets.

    A bucket's leader is its most representative node, the one whose oversized buckets have the
    largest total size.
    """
    oversized_buckets = F.filter(
        "buckets", lambda bucket: bucket["size"] > max_bucket_size
    )
    total_bucket_size = F.expr(
        "aggregate(buckets.size, 0L, (total, size) -> total + size)"
    )
    skewed_nodes = skewed_nodes.withColumn("buckets", oversized_buckets).withColumn(
        "typical", total_bucket_size
    )
    entries = skewed_nodes.select("node", "typical", F.inline("buckets"))
    leaders = entries.groupBy("bucket").agg(
        F.expr("max_by(node, (typical, node)) AS leader")
    )
    entries_with_leader = materialize(leaders).join_to(entries, ["bucket"])
    assignments = entries_with_leader.groupBy("node").agg(
        F.mode("leader", deterministic=True).alias("crowd")
    )
    members = skewed_nodes.select("node", "head", "typical", "draw", "load")
    return members.join(assignments.hint("merge"), "node")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of each group, with the group's pivots on the left side."""
    rank = F.row_number().over(
        Window.partitionBy("crowd").orderBy(F.desc("typical"), "draw")
    )
    pivot_nodes = materialize(
        members.select("node", rank.alias("place")).where(F.col("place") <= _NUM_PIVOTS)
    )
    pivots = pivot_nodes.join_to(members, ["node"], "semi").select(
        "crowd", "node", "text"
    )
    blocks = members.select("crowd", "block").distinct()
    blocks = blocks.repartition(get_shuffle_partitions(blocks), "block")
    replicated_pivots = materialize(pivots, F.octet_length("text")).join_to(
        blocks, ["crowd"]
    )
    left, right = (
        df.selectExpr(
            "array(crowd, block) AS tile", f"{side} AS side", "crowd", "node", "text"
        )
        for df, side in ((replicated_pivots, LEFT), (members, RIGHT))
    )
    return left.union(right)


def with_cliques(
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    max_bucket_size: int,
    with_fringe: bool = False,
) -> DataFrame:
    """Add a nullable ``clique`` column by searching buckets larger than ``max_bucket_size``.

    ``with_fringe`` includes fringe nodes in the clique, for callers that do not count edges.
    """

    def find_clique_members(tile: pa.RecordBatch) -> pa.RecordBatch:
        is_pivot = tile["side"].to_numpy() == LEFT
        shingles = Shingles.of(tile["text"], shingle_words)
        is_member = shingles.least_similarity(np.count_nonzero(is_pivot)) >= threshold
        if with_fringe:
            pivot_indices = np.flatnonzero(is_member & is_pivot)
            candidate_indices = np.flatnonzero(~is_member)
            pivot_indices, candidate_indices = np.tile(
                pivot_indices, len(candidate_indices)
            ), np.repeat(candidate_indices, len(pivot_indices))
            is_member[
                candidate_indices[
                    shingles.jaccard(pivot_indices, candidate_indices) >= threshold
                ]
            ] = True
        batch = pa.record_batch({"node": tile["node"], "clique": tile["crowd"]})
        return batch.filter(is_member & ~is_pivot)

    skewed_nodes = nodes.where(F.array_max("buckets.size") > max_bucket_size)
    if not skewed_nodes.count():
        return nodes.withColumn("clique", F.lit(None).cast("long"))
    groups = materialize(_assign_candidate_groups(skewed_nodes, max_bucket_size)).rows
    texts = join_node_texts(groups, texts).hint("merge")
    members = materialize(
        assign_salted_blocks(groups, "crowd").join(texts, "node")
    ).rows
    clique_members = map_each_tile(
        _build_pivot_tiles(members), find_clique_members, "node BIGINT, clique BIGINT"
    )
    return materialize(clique_members).join_to(nodes, ["node"], "left")


def clique_links(nodes: DataFrame) -> DataFrame:
    """Return each member's ``anchor`` (minimum clique node) and ``links`` (others' doc count)."""
    members = nodes.where("clique IS NOT NULL").select("node", "clique", "copies")
    totals = members.groupBy("clique").agg(
        F.min("node").alias("anchor"), F.sum("copies").alias("documents")
    )
    members_with_totals = materialize(totals).join_to(members, ["clique"])
    return members_with_totals.selectExpr(
        "node", "anchor", "documents - copies AS links"
    )

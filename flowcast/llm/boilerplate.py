"""Rebucketing of texts in buckets skewed by shared boilerplate, without losing any matches.

A common footer or licence puts unrelated texts in the same bucket, making every pair a candidate.
However, a near duplicate can be missing only a small fraction of a text's shingles. A text with
more *rare* shingles than that must share one with each near duplicate, and the rarest shared
shingle is among the rarest of both texts (the prefix filter of Chaudhuri et al., *A Primitive
Operator for Similarity Joins in Data Cleaning*, 2006).

Such a text is moved from its oversized buckets to small buckets keyed by its rarest shingles, where
its candidate pairs are pruned and verified as usual.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.shingles import Shingles
from flowcast.llm.tables import Batches, map_texts, materialize
from flowcast.llm.tiles import with_buckets

# Sentinel band for buckets derived from rare shingles.
NO_BAND = -1

_CHUNK_BYTES = 1 << 19


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per node and distinct shingle, with the node's shingle count as ``length``."""

    def hash_shingles(batches: Batches) -> Batches:
        for batch in batches:
            row_indices, hashes = Shingles.of(
                batch["text"], shingle_words
            ).hashed_sets()
            columns = [
                batch["node"].take(row_indices),
                np.bincount(row_indices)[row_indices],
                hashes,
            ]
            yield pa.record_batch(columns, ["node", "length", "shingle"])

    return map_texts(
        texts, hash_shingles, "node BIGINT, length BIGINT, shingle BIGINT", _CHUNK_BYTES
    )


def _build_rare_shingle_buckets(shingles: DataFrame, max_bucket_size: int) -> DataFrame:
    """Bucket each node's rare shingles, those that occur in at most ``max_bucket_size`` nodes.

    Shingles that occur in the same set of nodes, such as those of a shared passage, form one
    ``bucket``. ``size`` is its number of nodes and ``count`` is its number of shingles.
    """
    common_shingles = (
        shingles.groupBy("shingle").count().where(F.col("count") > max_bucket_size)
    )
    rare_shingles = materialize(common_shingles.select("shingle")).join_to(
        shingles, ["shingle"], "anti"
    )
    by_shingle = Window.partitionBy("shingle")
    size = F.count("*").over(by_shingle)
    bucket = F.bit_xor(F.xxhash64("node")).over(by_shingle)
    bucketed = rare_shingles.withColumns({"size": size, "bucket": bucket})
    return bucketed.groupBy("node", "length", "size", "bucket").count()


def _select_rarest_buckets(
    rare_buckets: DataFrame,
    skewed_nodes: DataFrame,
    threshold: float,
    max_bucket_size: int,
) -> DataFrame:
    """Select each node's rarest buckets, with ``leaves`` set if they replace its oversized ones.

    A node is moved if every near duplicate must share at least one of these buckets, and if the
    move reduces its number of candidates.
    """
    sum_oversized_sql = (
        f"(total, size) -> total + if(size > {max_bucket_size}, size, 0)"
    )
    oversized_totals = skewed_nodes.selectExpr(
        "node", f"aggregate(buckets.size, 0L, {sum_oversized_sql}) crowding"
    )
    by_node = Window.partitionBy("node")
    shingle_count = F.sum("count")
    max_missing = F.ceil((1 - threshold) * F.col("length"))
    return (
        rare_buckets.join(oversized_totals.hint("merge"), "node")
        .withColumn(
            "rarer",
            shingle_count.over(by_node.orderBy("size", "bucket")) - F.col("count"),
        )
        .withColumn("suffice", shingle_count.over(by_node) > max_missing)
        .where(F.col("rarer") <= max_missing)
        .withColumn("met", F.sum("size").over(by_node))
        .selectExpr("node", "bucket", "rarer", "suffice AND met < crowding AS leaves")
    )


def rebucket_oversized(
    skewed_nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    max_bucket_size: int,
) -> DataFrame:
    """Recompute ``buckets`` for all nodes in a bucket larger than ``max_bucket_size``.

    ``texts`` holds the ``text`` of each such ``node``. Nodes left with no candidates are dropped.
    """
    rare_buckets = _build_rare_shingle_buckets(
        _explode_shingles(texts, shingle_words), max_bucket_size
    )
    rarest_buckets = materialize(
        _select_rarest_buckets(rare_buckets, skewed_nodes, threshold, max_bucket_size)
    ).rows
    moved_nodes = materialize(
        rarest_buckets.where("leaves AND rarer = 0").select("node")
    )
    if not moved_nodes.size:
        return skewed_nodes

    by_bucket = Window.partitionBy("bucket")
    new_entries = (
        rarest_buckets.withColumn("size", F.count("*").over(by_bucket))
        .withColumn("is_needed", F.max("leaves").over(by_bucket))
        .where("is_needed AND size > 1")
        .select("node", "size", F.lit(NO_BAND).alias("band"), "bucket")
    )
    entries = skewed_nodes.select("node", F.inline("buckets"))
    is_oversized = F.col("size") > max_bucket_size
    unmoved_entries = moved_nodes.join_to(
        entries.where(is_oversized).drop("size"), ["node"], "anti"
    )
    bucket_sizes = materialize(
        unmoved_entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    retained_entries = entries.where(~is_oversized).unionByName(
        bucket_sizes.join_to(unmoved_entries, ["bucket"])
    )
    return materialize(
        with_buckets(
            skewed_nodes.drop("buckets"), retained_entries.unionByName(new_entries)
        )
    ).rows

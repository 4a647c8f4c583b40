"""Group texts into *tiles* of bounded size, so that pairs are generated only within tasks."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.llm.tables import (
    DOCUMENT_KEY,
    Batches,
    get_shuffle_partitions,
    materialize,
)

# In a tile, WITHIN rows are self-joined and LEFT rows are cross-joined with RIGHT rows.
WITHIN, LEFT, RIGHT = 0, 1, 2

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


def join_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each ``node`` to the ``text`` of its ``head`` document. No other text is shuffled."""
    head_keys = materialize(nodes.select("node", "head.doc_id", "head.text_hash"))
    return (
        head_keys.join_to(texts, DOCUMENT_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def with_buckets(nodes: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``buckets`` array of (size, band, bucket) entries, dropping nodes that have none."""
    buckets = F.collect_list(F.struct("size", "band", "bucket")).alias("buckets")
    return nodes.join(entries.groupBy("node").agg(buckets).hint("merge"), "node")


def assign_salted_blocks(nodes: DataFrame, group_col: str) -> DataFrame:
    """Split each group's nodes into ``ceil(sum(load))`` blocks, using ``draw`` as the salt."""
    block_counts = nodes.groupBy(group_col).agg(F.ceil(F.sum("load")).alias("blocks"))
    joined = materialize(block_counts.where("blocks > 1")).join_to(
        nodes, [group_col], "left"
    )
    salt = F.expr("floor(draw * nvl(blocks, 1))")
    return joined.withColumn("block", F.xxhash64(group_col, salt)).drop("blocks")


def tile_columns(
    own_block: Column, other_block: Column, *group_cols: str
) -> list[Column]:
    """Return the ``tile`` key for a pair of blocks and the row's ``side`` in that tile."""
    side = (
        F.when(own_block == other_block, WITHIN)
        .when(own_block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    tile = F.array(
        *group_cols, F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    return [tile.alias("tile"), side.alias("side")]


def find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    tile_keys = batch["tile"].flatten().to_numpy().reshape(len(batch), -1)
    return np.flatnonzero(
        np.append(True, (tile_keys[1:] != tile_keys[:-1]).any(axis=1))
    )


def map_tiles(df: DataFrame, func: BatchTransform, schema: str) -> DataFrame:
    """Repartition by ``tile`` and apply ``func`` to batches of one or more complete tiles."""

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            if last_start := find_tile_starts(batch)[-1]:
                yield func(batch[:last_start])
            pending = [batch[last_start:]]
        yield from map(func, pending)

    # A tile's cost is not proportional to its size in bytes, so partitions must not be coalesced.
    partitioned = df.repartition(
        get_shuffle_partitions(df), "tile"
    ).sortWithinPartitions("tile", "side")
    return partitioned.mapInArrow(process_partition, schema)


def map_each_tile(df: DataFrame, func: BatchTransform, schema: str) -> DataFrame:
    """Like ``map_tiles``, but call ``func`` once per tile."""

    def apply_per_tile(tiles: pa.RecordBatch) -> pa.RecordBatch:
        bounds = pairwise([*find_tile_starts(tiles), len(tiles)])
        return pa.concat_batches([func(tiles[start:end]) for start, end in bounds])

    return map_tiles(df, apply_per_tile, schema)

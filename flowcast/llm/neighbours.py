"""Approximate maximum inner product search using an IVF index and adaptive dimension sampling.

Vectors are clustered into inverted lists by direction, and each query probes its nearest lists.
After a random rotation, the leading dimensions of two unit vectors give an unbiased estimate of
their squared distance. Each list is therefore scanned one block of dimensions at a time, and a
candidate is pruned as soon as a hypothesis test shows that it cannot beat the query's current k-th
best (Gao and Long, *High-Dimensional Approximate Nearest Neighbor Search: with Reliable and
Efficient Distance Comparison Operations*, 2023). Candidates that pass every test are scored exactly.

The lists are concatenated and partitioned into equal-sized *cells*, so small lists share a task
and a skewed list is spread across many. Each task scans one cell for one block of queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.tables import materialize
from flowcast.llm.words import counts_to_offsets, ranges

_KMEANS_STEPS = 10
_MIN_SAMPLES_PER_LIST = 16
_NUM_TUNING_QUERIES = 256
_ROUTING_BATCH_SIZE = 1024
_TILE_ROWS = 64
_TILE_VALUES = 1 << 22
# Upper bound on the float32 rounding error in the squared distance between two unit vectors.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SearchSettings:
    """Settings for training and searching the index.

    The centroids and probe count are fitted on a hash-based sample of at most ``sample_rows``
    vectors. The number of lists is the square root of the row count, capped at one per 32 sampled
    vectors. The probe count is tuned to reach ``target_recall`` on the held-out half of the sample.
    A candidate is pruned when its partial distance is ``confidence`` standard deviations too high.
    ``cell_rows`` and ``block_queries`` limit the amount of data per task.
    """

    sample_rows: int = 32_768
    target_recall: float = 0.97
    block_columns: int = 16
    confidence: float = 3.0
    cell_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "_Vectors":
        lengths = pc.list_value_length(rows["embedding"]).to_numpy()
        values = np.zeros((len(rows), dimensions))
        values[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
            rows["embedding"]
        )
        return cls(
            rows["vec_id"].to_numpy(),
            values,
            np.hypot.reduce(values, axis=1, initial=0),
        )

    @property
    def directions(self) -> np.ndarray:
        return (self.values / self.norms[:, None]).astype(np.float32)


class _IvfQuantizer(NamedTuple):
    """The centroids, random rotation and probe count of a trained IVF index."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    def read(self, rows: pa.Table | pa.RecordBatch) -> _Vectors:
        return _Vectors.of(rows, len(self.rotation))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.where(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _spherical_kmeans(directions: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = directions[:num_clusters].copy()
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (directions @ centroids.T).argmax(axis=1), directions)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _estimate_num_probes(
    centroids: np.ndarray, held_out: _Vectors, k: int, target_recall: float
) -> int:
    """Estimate how many lists to probe to reach ``target_recall`` on held-out queries."""
    if len(held_out.ids) <= k + 1 or target_recall >= 1:
        return len(centroids)
    similarities = held_out.directions @ centroids.T
    scores = held_out.directions[:_NUM_TUNING_QUERIES] @ held_out.values.T
    np.fill_diagonal(scores, -np.inf)
    neighbour_lists = similarities.argmax(axis=1)[
        np.argpartition(-scores, k, axis=1)[:, :k]
    ]
    list_ranks = np.argsort(
        np.argsort(-similarities[:_NUM_TUNING_QUERIES], kind="stable")
    )
    return (
        int(
            np.quantile(
                np.take_along_axis(list_ranks, neighbour_lists, 1),
                target_recall,
                method="higher",
            )
        )
        + 1
    )


def _fit_quantizer(
    vectors: DataFrame,
    num_vectors: int,
    dimensions: int,
    k: int,
    settings: SearchSettings,
) -> _IvfQuantizer:
    sample_hash = F.xxhash64(F.lit(settings.seed), "vec_id", "embedding")
    sample = vectors.where(F.pmod(sample_hash, num_vectors) < settings.sample_rows)
    sample = sample.orderBy(sample_hash).limit(settings.sample_rows).toArrow()
    sample = _Vectors.of(
        sample if len(sample) else vectors.limit(1).toArrow(), dimensions
    )
    # Deduplicate: identical vectors would take up many centroids and make tuning queries too easy.
    unique_idx = np.sort(np.unique(sample.values, axis=0, return_index=True)[1])
    train_idx = unique_idx[::2]
    held_out_idx = unique_idx[1::2]

    num_lists = max(
        1, min(math.isqrt(num_vectors), len(train_idx) // _MIN_SAMPLES_PER_LIST)
    )
    centroids = _spherical_kmeans(sample.directions[train_idx], num_lists)
    held_out = _Vectors(*(column[held_out_idx] for column in sample))
    gaussian_matrix = np.random.default_rng(settings.seed).standard_normal(
        (dimensions, dimensions)
    )
    rotation = np.linalg.qr(gaussian_matrix)[0].astype(np.float32)
    return _IvfQuantizer(
        centroids,
        rotation,
        _estimate_num_probes(centroids, held_out, k, settings.target_recall),
    )


def _assign_lists(vectors: DataFrame, quantizer: _IvfQuantizer) -> DataFrame:
    """Add a ``list`` column with the index of each vector's nearest centroid."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = (
                quantizer.read(batch).directions @ quantizer.centroids.T
            ).argmax(axis=1)
            yield batch.append_column("list", pa.array(list_ids, pa.int32()))

    return vectors.mapInArrow(
        assign_batches, vectors.withColumn("list", F.lit(0)).schema
    )


def _route_queries(
    queries: DataFrame,
    quantizer: _IvfQuantizer,
    list_sizes: np.ndarray,
    k: int,
    cell_rows: int,
) -> DataFrame:
    """Add ``probed``, a bitmask of the lists each query probes, and the ``cells`` they span.

    A query probes additional lists if needed, until they contain more than ``k`` rows in total.
    """
    list_offsets = counts_to_offsets(list_sizes)
    first_cell = list_offsets[:-1] // cell_rows
    cell_count = np.where(
        list_sizes > 0, (list_offsets[1:] - 1) // cell_rows - first_cell + 1, 0
    )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                rows = batch.slice(start, _ROUTING_BATCH_SIZE)
                order = np.argsort(
                    -quantizer.read(rows).directions @ quantizer.centroids.T,
                    kind="stable",
                )
                probed_by_rank = (
                    np.cumsum(list_sizes[order], axis=1) - list_sizes[order] <= k
                )
                probed_by_rank[:, : quantizer.probes] = True
                probed = np.take_along_axis(probed_by_rank, np.argsort(order), 1)

                list_ids = np.nonzero(probed)[1]
                cells = ranges(first_cell[list_ids], cell_count[list_ids])
                cells = pa.ListArray.from_arrays(
                    counts_to_offsets(probed @ cell_count), cells
                )
                bitmasks = pa.array(
                    map(bytes, np.packbits(probed, axis=1)), pa.binary()
                )
                yield rows.append_column("probed", bitmasks).append_column(
                    "cells", cells
                )

    schema = f"{queries.schema.toDDL()}, probed BINARY, cells ARRAY<BIGINT>"
    return queries.mapInArrow(route_batches, schema).withColumn(
        "cells", F.array_distinct("cells")
    )


class _CellScanner:
    """Finds each query's top-k rows within one cell, scanning one tile of rows at a time."""

    def __init__(
        self,
        queries: _Vectors,
        rows: _Vectors,
        quantizer: _IvfQuantizer,
        k: int,
        settings: SearchSettings,
    ):
        self.queries, self.rows, self.k = queries, rows, k
        dimensions = len(quantizer.rotation)
        split_points = np.arange(
            settings.block_columns, dimensions, settings.block_columns
        )
        self.query_blocks, self.row_blocks = (
            [
                block.copy()
                for block in np.hsplit(
                    vectors.directions @ quantizer.rotation, split_points
                )
            ]
            for vectors in (queries, rows)
        )
        # The fraction of the squared distance in the leading dimensions follows a beta distribution.
        mean = split_points / dimensions
        stddev = np.sqrt(2 * mean * (1 - mean) / (dimensions + 2))
        self.plausible_shares = np.append(
            np.minimum(mean + settings.confidence * stddev, 1), 1
        )
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.found = np.full((len(queries.ids), k), -1)

    def survivors(
        self, query_indices: np.ndarray, tile: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs that pass every partial distance test."""
        # To beat the current k-th best, a row's unit vector must be within this squared distance.
        score_thresholds = (
            self.scores[query_indices, -1] / self.queries.norms[query_indices]
        )[:, None]
        max_dist = 2 - 2 * score_thresholds / self.rows.norms[tile]

        left = self.query_blocks[0][query_indices]
        right = self.row_blocks[0][tile]
        dist = (
            np.vecdot(left, left)[:, None]
            + np.vecdot(right, right)
            - 2 * left @ right.T
        )
        keep = np.nonzero(
            dist <= self.plausible_shares[0] * max_dist + _ROUNDING_TOLERANCE
        )
        query_idx = query_indices[keep[0]]
        row_idx = tile[keep[1]]
        dist = dist[keep]
        max_dist = max_dist[keep]
        for block, max_fraction in enumerate(self.plausible_shares[1:], 1):
            diffs = self.query_blocks[block].take(query_idx, 0) - self.row_blocks[
                block
            ].take(row_idx, 0)
            dist += np.einsum("ij,ij->i", diffs, diffs)
            keep = np.flatnonzero(dist <= max_fraction * max_dist + _ROUNDING_TOLERANCE)
            query_idx = query_idx[keep]
            row_idx = row_idx[keep]
            dist = dist[keep]
            max_dist = max_dist[keep]
        is_not_self = self.queries.ids[query_idx] != self.rows.ids[row_idx]
        return query_idx[is_not_self], row_idx[is_not_self]

    def admit(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Score candidate pairs on the original vectors and merge them into each query's top k."""
        exact_scores = (
            self.queries.values[query_idx] * self.rows.values[row_idx]
        ).cumsum(axis=1)[:, -1]
        unique_queries = np.unique(query_idx)
        merged_queries = np.concatenate([np.repeat(unique_queries, self.k), query_idx])
        merged_scores = np.concatenate(
            [self.scores[unique_queries].ravel(), exact_scores]
        )
        merged_rows = np.concatenate([self.found[unique_queries].ravel(), row_idx])
        order = np.lexsort((self.rows.ids[merged_rows], -merged_scores, merged_queries))
        top_k = order[
            np.searchsorted(merged_queries[order], unique_queries)[:, None]
            + np.arange(self.k)
        ]
        self.scores[unique_queries], self.found[unique_queries] = (
            merged_scores[top_k],
            merged_rows[top_k],
        )

    def scan_list(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        batch_size = max(1, _TILE_VALUES // (_TILE_ROWS * self.rows.values.shape[1]))
        for query_start in range(0, len(query_indices), batch_size):
            for row_start in range(0, len(row_indices), _TILE_ROWS):
                tile = row_indices[row_start : row_start + _TILE_ROWS]
                self.admit(
                    *self.survivors(
                        query_indices[query_start : query_start + batch_size], tile
                    )
                )

    def result(self) -> pa.Table:
        query_idx, rank = np.nonzero(self.found >= 0)
        neighbour_ids = self.rows.ids[self.found[query_idx, rank]]
        columns = [
            self.queries.ids[query_idx],
            neighbour_ids,
            self.scores[query_idx, rank],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def _top_k_candidate_mask(rows: _Vectors, k: int) -> np.ndarray:
    """Flag the rows that can reach a top k: the ``k + 1`` smallest ids of each distinct vector."""
    vector_bytes = rows.values.view(
        f"V{rows.values.itemsize * rows.values.shape[1]}"
    ).ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    unique_pairs, pair_idx = np.unique(
        np.column_stack([group_ids, rows.ids]), axis=0, return_inverse=True
    )
    return pair_idx - np.searchsorted(unique_pairs[:, 0], group_ids) <= k


def _scan_cells(
    routed_queries: DataFrame,
    index: DataFrame,
    quantizer: _IvfQuantizer,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return the top-k rows of each cell for every query that probes it."""

    def scan_cell(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        scanner = _CellScanner(
            quantizer.read(queries), quantizer.read(rows), quantizer, k, settings
        )
        bitmasks = np.frombuffer(b"".join(queries["probed"].to_pylist()), np.uint8)
        probed = np.unpackbits(
            bitmasks.reshape(-1, math.ceil(len(quantizer.centroids) / 8)), axis=1
        )
        list_ids = rows["list"].to_numpy()
        is_candidate = _top_k_candidate_mask(scanner.rows, k)
        for list_id in np.unique(list_ids):
            row_indices = np.flatnonzero((list_ids == list_id) & is_candidate)
            scanner.scan_list(np.flatnonzero(probed[:, list_id]), row_indices)
        return scanner.result()

    query_cells = routed_queries.select(
        "vec_id", "embedding", "probed", F.explode("cells").alias("cell")
    )
    num_blocks = F.ceil(F.count("*") / settings.block_queries).alias("blocks")
    blocks_per_cell = materialize(query_cells.groupBy("cell").agg(num_blocks))
    query_cells = blocks_per_cell.join_to(query_cells, ["cell"])
    query_cells = query_cells.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    ).drop("blocks")
    index_replicas = blocks_per_cell.join_to(index, ["cell"])
    index_replicas = index_replicas.withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    ).drop("blocks")
    cogrouped = query_cells.groupBy("cell", "block").cogroup(
        index_replicas.groupBy("cell", "block")
    )
    return cogrouped.applyInArrow(
        scan_cell, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and every row of ``vectors`` is indexed.
    A query never matches rows with its own id. Scores are exact, and the smaller id wins ties.

    Rows are dropped if the id is null or the vector is null, empty, all zeros or contains a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate rows are separate candidates, while
    queries are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored, and empty input gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    [(num_vectors, dimensions)] = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).collect()
    if not num_vectors:
        return spark.createDataFrame(
            [], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
        )

    quantizer = _fit_quantizer(vectors, num_vectors, dimensions, k, settings)
    index = materialize(_assign_lists(vectors, quantizer)).rows
    counts_by_list = dict(index.groupBy("list").count().collect())
    list_sizes = np.array(
        [counts_by_list.get(list_id, 0) for list_id in range(len(quantizer.centroids))]
    )
    list_start, list_size = (
        F.lit(lookup)[F.col("list")]
        for lookup in (counts_to_offsets(list_sizes), list_sizes)
    )
    index = index.withColumn(
        "cell", list_start + F.pmod(F.xxhash64("vec_id", "embedding"), list_size)
    )
    index = index.withColumn("cell", F.expr(f"cell div {settings.cell_rows}"))

    # Truncate queries to the index dimensionality; extra values would only be multiplied by zero.
    min_embedding = F.slice(F.min("embedding"), 1, dimensions).alias("embedding")
    queries = _filter_valid_vectors(
        _filter_valid_vectors(queries).groupBy("vec_id").agg(min_embedding)
    )
    routed_queries = materialize(
        _route_queries(queries, quantizer, list_sizes, k, settings.cell_rows)
    ).rows

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    candidates = _scan_cells(routed_queries, index, quantizer, k, settings)
    return candidates.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> float | None:
    """Return the recall@k of ``results``, or ``None`` if the queries have no true neighbours.

    The ground truth comes from probing every list with probabilistic pruning disabled. This scans
    all vectors for each query, so pass only a sample of a large query set.
    """
    exact_settings = SearchSettings(target_recall=1.0, confidence=math.inf)
    hits = (
        results.select("query_id", "vec_id", F.lit(1).alias("hit"))
        .distinct()
        .hint("merge")
    )
    ground_truth = nearest_neighbours(vectors, queries, k, exact_settings)
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .selectExpr("avg(nvl(hit, 0))")
        .first()[0]
    )

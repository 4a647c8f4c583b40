"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

Texts that match in a MinHash LSH band are candidates. Their signatures are compared incrementally,
and a pair is pruned once the posterior probability that it reaches the threshold falls below a
tolerance. The remaining pairs are verified exactly (BayesLSH-Lite in Satuluri and Parthasarathy,
*Bayesian Locality Sensitive Hashing for Fast Similarity Search*, 2012).

Exact duplicates are first collapsed into one *node*. Pairs are only generated within tasks, in
*tiles* of bounded size:

1. Pruning splits each bucket into slices and filters the candidate pairs of every two slices. For
   each node, it outputs the *blocks* (groups of likely similar texts) that hold its candidates.
2. Verification receives a node's text once per such block, regardless of how many bands matched.
   It outputs the node's link count and one edge that preserves its connected component.

Any number of exact duplicates therefore costs the same as one text. Texts that fall into an
oversized bucket only because they share a passage can be moved out of it (``boilerplate``). When
near duplicates cause the skew, those that are provably all linked form a *clique*, whose links are
counted without enumerating its pairs (``cliques``). Only pairs involving a text outside the clique
remain, and they are distributed evenly across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.boilerplate import NO_BAND, rebucket_oversized
from flowcast.llm.cliques import clique_links, with_cliques
from flowcast.llm.components import connected_components
from flowcast.llm.shingles import Shingles
from flowcast.llm.tables import (
    DOCUMENT_KEY,
    Batches,
    select_keyed_rows,
    select_keyed_texts,
    map_texts,
    materialize,
)
from flowcast.llm.tiles import (
    LEFT,
    WITHIN,
    assign_salted_blocks,
    map_each_tile,
    map_tiles,
    join_node_texts,
    tile_columns,
    find_tile_starts,
    with_buckets,
)
from flowcast.llm.words import (
    counts_to_offsets,
    hash_windows,
    ranges,
    sorted_distinct,
    slice_by_size,
)
from flowcast.sources.workspace import new_scratch_path, scratch_scope, write_table

_CHUNK_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 18
_KEY_BYTES = 32


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold, recall and performance settings for the self-join.

    LSH banding misses a pair exactly at the threshold with probability below ``band_tolerance``,
    and each pruning round compares ``step`` more hashes. A slice holds about ``slice_texts`` texts,
    and a block about ``block_shingles`` shingles or ``block_texts`` texts; these sizes do not
    affect the result. Neither does ``thins_buckets``, which adds a few shuffles to avoid pairing
    texts on shared boilerplate. Enable it when one passage dominates many thousands of texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 160
    step: int = 32
    band_tolerance: float = 1e-5
    posterior_tolerance: float = 1e-6
    slice_texts: int = 1024
    block_texts: int = 512
    block_shingles: int = 1 << 18
    seed: int = 0
    thins_buckets: bool = False

    @cached_property
    def band_width(self) -> int:
        """The largest band width within ``band_tolerance``, which yields the fewest candidates."""
        for width in range(self.hashes, 0, -1):
            if (1 - self.threshold**width) ** (
                self.hashes // width
            ) <= self.band_tolerance:
                return width
        raise ValueError(
            f"A threshold of {self.threshold} needs over {self.hashes} hashes"
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_width

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches a pair needs to pass pruning, keyed by number of hashes compared.

        Under a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its
        mass above the threshold t equals P(X <= m) for X ~ Binomial(n + 1, t).
        """

        def compute_min_matches(n_compared: int) -> int:
            trials, p = n_compared + 1, self.threshold
            pmf = (
                math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
                for m in range(n_compared)
            )
            return sum(
                posterior < self.posterior_tolerance for posterior in accumulate(pmf)
            )

        return {
            n: compute_min_matches(n)
            for n in range(self.step, self.hashes + 1, self.step)
        }


class _TileBatch:
    """A batch of complete tiles, sorted by ``tile`` and ``side``, with each row's signature."""

    def __init__(self, rows: pa.RecordBatch, settings: JoinSettings):
        self.rows, self.settings = rows, settings
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16)
        self.signatures = signatures.reshape(len(rows), settings.hashes)
        band_values = self.signatures[:, : settings.bands * settings.band_width].ravel()
        keys = hash_windows(band_values, settings.band_width)[:: settings.band_width]
        self.band_keys = keys.reshape(len(rows), settings.bands).T.copy()

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (left, right) row indices of each tile's pairs in batches of bounded size."""
        row_idx = np.arange(len(self.rows))
        side = self["side"]
        run_ids = (
            3 * np.searchsorted(find_tile_starts(self.rows), row_idx, "right") + side
        )
        right_starts = np.where(
            side == WITHIN, row_idx + 1, np.searchsorted(run_ids, run_ids, "right")
        )
        counts = (
            np.searchsorted(run_ids, run_ids + (side == LEFT), "right") - right_starts
        )
        for row_slice in slice_by_size(counts, _PAIR_BATCH_SIZE):
            yield np.repeat(row_idx[row_slice], counts[row_slice]), ranges(
                right_starts[row_slice], counts[row_slice]
            )

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band for each pair, or -1 if none matches."""
        first_band = np.full(len(left), -1)
        unmatched_idx = np.arange(len(left))
        for band, keys in enumerate(self.band_keys):
            is_match = keys[left] == keys[right]
            first_band[unmatched_idx[is_match]] = band
            unmatched_idx = unmatched_idx[~is_match]
            left = left[~is_match]
            right = right[~is_match]
            if not len(unmatched_idx):
                break
        return first_band

    def prune(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that are still sufficiently likely to reach the similarity threshold."""
        matches = np.zeros(len(left), np.int64)
        for n_compared, min_matches in self.settings.least_matches.items():
            hashes = self.signatures[
                :, n_compared - self.settings.step : n_compared
            ].copy()
            matches += np.count_nonzero(
                hashes.take(left, 0) == hashes.take(right, 0), axis=1
            )
            is_likely = matches >= min_matches
            left = left[is_likely]
            right = right[is_likely]
            matches = matches[is_likely]
        return left, right


def _compute_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingles = Shingles.of(batch["text"], settings.shingle_words)
            fingerprints, signatures = shingles.sketch(settings.hashes, settings.seed)
            sketch_columns = {
                "content": pa.array(fingerprints),
                "n_shingles": shingles.counts,
                "signature": pa.array(map(bytes, signatures)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY} | sketch_columns
            )

    schema = "doc_id BIGINT, text_hash BIGINT, content BINARY, n_shingles BIGINT, signature BINARY"
    return map_texts(texts, sketch_batches, schema, _CHUNK_BYTES)


def _build_distinct_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate texts into nodes. ``head`` is the key of the duplicate with the smallest ID."""
    head = F.min(F.struct(F.isnull("doc_id").alias("is_last"), *DOCUMENT_KEY)).alias(
        "head"
    )
    copies = F.count("*").alias("copies")
    distinct_texts = sketches.groupBy("content", "n_shingles", "signature").agg(
        head, copies
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _find_candidates(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, along with those ``buckets``.

    ``load`` is the fraction of a block that a node fills, and ``draw`` is a hash-based salt in
    [0, 1).
    """
    band_bytes = 2 * settings.band_width
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", 1 + band * band_bytes, band_bytes)
        )
        for band in range(settings.bands)
    ]
    entries = nodes.select(
        "node", F.posexplode(F.array(bucket_keys)).alias("band", "bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    collisions = materialize(bucket_sizes.where("size > 1")).join_to(
        entries, ["bucket"]
    )
    load_fractions = F.col("n_shingles") / settings.block_shingles, F.lit(
        1 / settings.block_texts
    )
    return (
        with_buckets(nodes, collisions)
        .withColumn("draw", F.pmod(F.xxhash64("content"), 1 << 32) / (1 << 32))
        .withColumn("load", F.greatest(*load_fractions))
        .select("node", "head", "copies", "signature", "buckets", "draw", "load")
    )


def _assign_blocks(
    texts: DataFrame, candidates: DataFrame, settings: JoinSettings, counts_links: bool
) -> DataFrame:
    """Optionally rebucket oversized buckets, then add each node's ``clique`` (if any) and ``block``.

    A block is a salted partition of the node's clique or, without one, of its largest bucket,
    which near duplicates usually share.
    """
    clique_params = settings.shingle_words, settings.threshold, settings.slice_texts
    in_oversized_bucket = F.array_max("buckets.size") > settings.slice_texts
    skewed_nodes = candidates.where(in_oversized_bucket)
    if settings.thins_buckets and skewed_nodes.count():
        rebucketed = rebucket_oversized(
            skewed_nodes,
            materialize(join_node_texts(skewed_nodes, texts)).rows,
            *clique_params,
        )
        candidates = candidates.where(~in_oversized_bucket).unionByName(rebucketed)
    nodes = with_cliques(
        candidates, texts, *clique_params, with_fringe=not counts_links
    )
    blocking_key = F.expr("nvl(clique, array_max(buckets).bucket)")
    return assign_salted_blocks(nodes.withColumn("home", blocking_key), "home").drop(
        "home", "load"
    )


def _sliced(placed: DataFrame, slice_texts: int) -> DataFrame:
    """Replicate each node once per slice it must be compared with, in each of its buckets.

    The largest clique in an oversized bucket is assigned the last slices, which are not compared
    with each other.
    """
    entries = placed.select(
        "node", "clique", "signature", "draw", "block", F.inline("buckets")
    )
    clique_entries = entries.where(
        F.isnotnull("clique") & (F.col("size") > slice_texts)
    )
    largest_cliques = (
        clique_entries.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("clique", "count").alias("largest"),
            F.max("count").alias("settled"),
        )
    )
    entries = (
        materialize(largest_cliques)
        .join_to(entries, ["bucket"], "left")
        .fillna({"settled": 0})
    )
    n_regular_slices = F.ceil((F.col("size") - F.col("settled")) / slice_texts)
    n_clique_slices = F.ceil(F.col("settled") / slice_texts)
    salt = F.col("draw")
    in_largest_clique = F.col("clique") == F.col("largest")
    slice_id = F.when(
        in_largest_clique, n_regular_slices + F.floor(salt * n_clique_slices)
    ).otherwise(F.floor(salt * n_regular_slices))
    n_replicas = F.when(in_largest_clique, n_regular_slices).otherwise(
        n_regular_slices + n_clique_slices
    )
    replicated = entries.where(n_replicas > 0).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    clique = F.expr("nvl(clique, -1 - node) AS clique")
    tile_cols = tile_columns(slice_id, F.col("other"), "bucket")
    return replicated.select(*tile_cols, "band", "node", clique, "signature", "block")


def _prune_candidates(placed: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each node with ``partners``, the blocks of its candidates that pass pruning."""

    def prune_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        tiles = _TileBatch(rows, settings)
        blocks, block_idx = np.unique(tiles["block"], return_inverse=True)
        row_block_keys = []
        for left, right in tiles.pairs():
            is_cross_clique = tiles["clique"][left] != tiles["clique"][right]
            left = left[is_cross_clique]
            right = right[is_cross_clique]
            band = tiles["band"][left]
            owns_pair = (band == NO_BAND) | (
                band == tiles.first_shared_band(left, right)
            )
            left, right = tiles.prune(left[owns_pair], right[owns_pair])
            for row_idx, partner_idx in ((left, right), (right, left)):
                row_block_keys.append(
                    sorted_distinct(row_idx * len(blocks) + block_idx[partner_idx])
                )
        row_idx, partner_idx = np.divmod(
            sorted_distinct(np.concatenate(row_block_keys)), len(blocks)
        )
        row_idx, counts = np.unique(row_idx, return_counts=True)
        partners = pa.ListArray.from_arrays(
            counts_to_offsets(counts), blocks[partner_idx]
        )
        return pa.record_batch({"node": tiles["node"][row_idx], "partners": partners})

    tile_rows = _sliced(placed, settings.slice_texts)
    pruned = map_tiles(tile_rows, prune_batch, "node BIGINT, partners ARRAY<BIGINT>")
    partners = F.array_distinct(F.flatten(F.collect_set("partners")))
    return pruned.groupBy("node").agg(partners.alias("partners"))


def _find_links_in_tile(rows: pa.RecordBatch, settings: JoinSettings) -> pa.RecordBatch:
    """Return each linked node's link count and its component's smallest node ID within the tile."""
    tile = _TileBatch(rows, settings)
    left, right = np.concatenate([tile.prune(*pairs) for pairs in tile.pairs()], axis=1)
    is_candidate = tile.first_shared_band(left, right) >= 0
    left = left[is_candidate]
    right = right[is_candidate]
    similarity = Shingles.of(rows["text"], settings.shingle_words).jaccard(left, right)
    left = left[similarity >= settings.threshold]
    right = right[similarity >= settings.threshold]

    src = np.append(left, right)
    dst = np.append(right, left)
    link_counts = np.zeros(len(rows), np.int64)
    component_ids = tile["node"].copy()
    np.add.at(link_counts, src, tile["copies"][dst])
    while (component_ids[left] != component_ids[right]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    result = pa.record_batch(
        {"node": tile["node"], "anchor": component_ids, "links": link_counts}
    )
    return result.filter(link_counts > 0)


def _verify(texts: DataFrame, screened: DataFrame, settings: JoinSettings) -> DataFrame:
    tile_rows = screened.join(join_node_texts(screened, texts).hint("merge"), "node")
    tile_rows = tile_rows.withColumn("other", F.explode("partners"))
    tile_cols = tile_columns(F.col("block"), F.col("other"))
    tile_rows = tile_rows.select(*tile_cols, "node", "copies", "signature", "text")
    verify_tile = partial(_find_links_in_tile, settings=settings)
    return map_each_tile(
        tile_rows, verify_tile, "node BIGINT, anchor BIGINT, links BIGINT"
    )


def _assign_clusters(
    sketches: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Cluster the nodes by connected components, then join the clusters back to the documents."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links")).hint("merge")
    linked_nodes = (
        nodes.drop("signature")
        .join(link_counts, "node", "left")
        .where("links > 0 OR copies > 1")
    )
    linked_nodes = connected_components(links.select("node", "anchor")).join_to(
        linked_nodes, ["node"], "left"
    )
    linked_nodes = materialize(
        linked_nodes.withColumn("root", F.coalesce("parent", "node"))
    ).rows
    representatives = materialize(
        linked_nodes.groupBy("root").agg(F.min("head").alias("first")),
        F.lit(_KEY_BYTES),
    )
    clusters = representatives.join_to(linked_nodes, ["root"]).select(
        "content", "copies", "links", "first"
    )
    return (
        materialize(clusters, F.lit(2 * _KEY_BYTES))
        .join_to(sketches, ["content"], "left")
        .selectExpr(
            *DOCUMENT_KEY,
            "nvl(first.doc_id, doc_id) AS class_id",
            "nvl(links, 0) + nvl(copies, 1) - 1 AS n_links",
            "nvl(copies, 1) - 1 AS n_copies",
            "first IS NULL OR (first.doc_id <=> doc_id AND first.text_hash = text_hash) AS is_head",
        )
    )


def _self_join(
    docs: DataFrame, settings: JoinSettings, counts_links: bool
) -> DataFrame:
    """Run the self-join. Without ``counts_links``, ``n_links`` only indicates if any links exist."""
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    output_path = new_scratch_path(spark, "classes")
    with scratch_scope(spark):
        sketches = materialize(_compute_sketches(texts, settings)).rows
        nodes = materialize(_build_distinct_nodes(sketches)).rows
        blocked_nodes = _assign_blocks(
            texts,
            materialize(_find_candidates(nodes, settings)).rows,
            settings,
            counts_links,
        )
        screened = blocked_nodes.drop("buckets").join(
            _prune_candidates(blocked_nodes, settings).hint("merge"), "node"
        )
        verified = _verify(texts, materialize(screened).rows, settings)
        links = materialize(verified.unionByName(clique_links(blocked_nodes))).rows
        return write_table(_assign_clusters(sketches, nodes, links), output_path)


def cluster_similar_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster documents with a similarity self-join, returning one row per document.

    Two documents are linked if the Jaccard similarity of their shingles reaches the threshold.
    ``n_links`` counts a document's links, including those to its ``n_copies`` exact duplicates. A
    cluster is a connected component of the link graph; ``class_id`` is its smallest document ID,
    and ``is_head`` marks that document as its representative.

    Null and empty texts are duplicates of each other, as are repeated rows. Long texts are not
    truncated. A null ID represents a cluster only if the cluster has no other ID, and ties between
    different texts with the same ID are broken by text hash. Other columns are ignored, and an
    empty input produces an empty DataFrame.
    """
    return _self_join(docs, settings, counts_links=True)


def remove_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one representative row, with all columns, per ``cluster_similar_documents`` cluster.

    Links are not counted, so near duplicates already known to share a cluster are not compared.
    """
    clusters = _self_join(docs, settings, counts_links=False).where("n_links > 0")
    key_counts = clusters.groupBy(*DOCUMENT_KEY, "is_head").agg(
        F.count("*").alias("repeats")
    )
    duplicate_keys = materialize(key_counts.where("NOT is_head OR repeats > 1"))
    keyed_docs = select_keyed_rows(docs)
    deduplicated = duplicate_keys.join_to(keyed_docs, DOCUMENT_KEY, "anti")
    # Text is only shuffled for representatives whose own row appears more than once.
    repeated_head_keys = materialize(duplicate_keys.rows.where("is_head"))
    if repeated_head_keys.size:
        repeated_docs = repeated_head_keys.join_to(keyed_docs, DOCUMENT_KEY, "semi")
        deduplicated = deduplicated.unionByName(
            repeated_docs.dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("document.*")

"""Training examples, hash-partitioned across the cluster and cached between epochs."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.sources.workspace import cached

# Per-shard limits: minimum rows per step to amortize task overhead, and maximum rows in total.
MIN_STEP_ROWS = 10_000
MAX_SHARD_ROWS = 2_000_000

# Above this many shards, results are pre-aggregated on the executors before being collected.
MAX_COLLECTED_RESULTS = 256

# A standard deviation this small relative to the mean is rounding noise: the column is constant.
_SPREAD_TOLERANCE = 1e-12
# Small enough for a block's Jacobian to fit in a core's cache.
_BLOCK_ROWS = 2_048
# Target average size of a hash bucket, chosen so that a bucket rarely overflows one block.
_LOT_ROWS = 1_900
_CODEC = "zstd"
_BLOCK_SCHEMA = "step BIGINT, size BIGINT, numbers BINARY"


class Block(NamedTuple):
    """A chunk of one training step's examples, stored with one example per column."""

    step: int
    inputs: np.ndarray
    labels: np.ndarray


class Summary(NamedTuple):
    """Row count, order-independent hash, and each column's mean and standard deviation."""

    n_rows: int
    fingerprint: int
    means: np.ndarray
    spreads: np.ndarray


def summarise(
    examples: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> Summary:
    """Compute the statistics training needs in one pass. Constant columns get a stddev of 1."""
    stat_exprs = [
        F.expr(f"nvl({fn}(`{name}`), 0)") for fn in ("avg", "std") for name in columns
    ]
    fingerprint = F.sum(F.xxhash64(*keys, *columns).cast("decimal(28)"))
    [(n_rows, fingerprint, *stats)] = examples.agg(
        F.count("*"), fingerprint, *stat_exprs
    ).collect()
    means, stds = np.reshape(stats, (2, -1))
    stds = np.where(stds > _SPREAD_TOLERANCE * np.abs(means), stds, 1.0)
    return Summary(n_rows, int(fingerprint or 0), means, stds)


def assign_step(keys: Sequence[str], seed: int, steps: int) -> Column:
    """Hash each example to a step. The seed goes last to decorrelate this from the split hash."""
    return F.pmod(F.xxhash64(*keys, F.lit(seed)), steps)


def as_block(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix with one example per column."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def as_vector(columns: Sequence[str]) -> Column:
    """Combine columns into one array, since JVM-to-Python transfer cost grows with column count."""
    return F.array(*(F.col(name).cast("double") for name in columns))


def vectors_as_block(vectors: pa.Array, vector_size: int) -> np.ndarray:
    """Convert ``as_vector`` output to a matrix with one example per column and NaN for null."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, vector_size)
        .T.copy()
    )


def split_by_step_id(steps: np.ndarray, examples: np.ndarray) -> Iterator[Block]:
    """Split a matrix of inputs and labels into blocks. Its columns must be sorted by step."""
    step_ids, offsets = np.unique(steps, return_index=True)
    for step, batch in zip(
        step_ids.tolist(), np.hsplit(examples, offsets)[1:], strict=True
    ):
        for chunk in np.hsplit(batch, range(_BLOCK_ROWS, batch.shape[1], _BLOCK_ROWS)):
            yield Block(step, chunk[:-1], chunk[-1])


def _split_by_sample_key(
    batches: Iterable[pa.RecordBatch], vector_size: int
) -> Iterator[Block]:
    """Split (bucket ID, vector) rows into blocks, independently of Arrow batch boundaries.

    Rows must be sorted by bucket ID. Each block's ``step`` field holds its bucket ID.
    """
    carryover = None
    for batch in filter(len, batches):
        bucket_ids = batch[0].to_numpy()
        examples = vectors_as_block(batch[1], vector_size)
        if carryover:
            bucket_ids = np.append(
                np.full(len(carryover.labels), carryover.step), bucket_ids
            )
            examples = np.hstack(
                [np.vstack([carryover.inputs, carryover.labels]), examples]
            )
        *complete_blocks, carryover = split_by_step_id(bucket_ids, examples)
        yield from complete_blocks
    if carryover:
        yield carryover


def pack_block(block: Block) -> bytes:
    return block.inputs.tobytes() + block.labels.tobytes()


def _unpack_block(step: int, packed: pa.Buffer, n_inputs: int) -> Block:
    examples = np.frombuffer(packed).reshape(n_inputs + 1, -1)
    return Block(step, examples[:-1], examples[-1])


def unpack_blocks(batch: pa.RecordBatch, n_inputs: int) -> Iterator[Block]:
    """Deserialize blocks from rows of ``step`` and ``numbers`` (the output of ``pack_block``)."""
    for step, packed in zip(batch["step"].to_pylist(), batch["numbers"], strict=True):
        yield _unpack_block(step, packed.as_buffer(), n_inputs)


def _compress_block(block: Block) -> dict:
    packed = pack_block(block)
    compressed = pa.compress(packed, _CODEC, asbytes=True)
    return {"step": block.step, "size": len(packed), "numbers": compressed}


def _decompress_blocks(
    batches: Iterable[pa.RecordBatch], n_inputs: int
) -> Iterator[Block]:
    for batch in batches:
        for step, size, compressed in zip(*batch.columns, strict=True):
            packed = pa.decompress(compressed.as_buffer(), size.as_py(), _CODEC)
            yield _unpack_block(step.as_py(), packed, n_inputs)


def _to_binary_batch(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"numbers": [numbers.tobytes()]})


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = (
        np.frombuffer(row.as_buffer()) for batch in batches for row in batch["numbers"]
    )
    first = next(vectors, None)
    if first is not None:
        yield _to_binary_batch(sum(vectors, first))


@dataclass(frozen=True)
class Shards:
    """Cached blocks of examples, with one partition per shard, each sorted by step.

    Each block is a single binary value, which avoids per-row JVM-to-Python conversion in every
    epoch. Blocks are losslessly compressed so that several times as many examples fit in memory.
    """

    blocks: DataFrame
    summary: Summary
    count: int
    steps: int

    @property
    def n_rows(self) -> int:
        return self.summary.n_rows

    def total(
        self, func: Callable[[Iterable[Block]], np.ndarray], step: int | None = None
    ) -> np.ndarray:
        """Apply ``func`` to each shard's blocks, optionally for one step, and sum the results."""
        n_inputs = len(self.summary.means) - 1

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _to_binary_batch(func(_decompress_blocks(batches, n_inputs)))

        blocks = self.blocks if step is None else self.blocks.where(f"step = {step}")
        results = blocks.mapInArrow(map_partition, "numbers BINARY")
        if self.count > MAX_COLLECTED_RESULTS:
            results = results.repartition(MAX_COLLECTED_RESULTS).mapInArrow(
                _add_up, results.schema
            )
        return sum(np.frombuffer(row.numbers) for row in results.collect())


def choose_shard_count(n_rows: int, steps: int, cores: int) -> int:
    """Choose a shard count that keeps the cores busy within the per-shard row limits.

    A count above ``cores`` is rounded up to a multiple of it, because one leftover shard needs
    another wave of tasks and could double the duration of a pass.
    """
    min_shards = math.ceil(n_rows / MAX_SHARD_ROWS)
    if min_shards > cores:
        return math.ceil(min_shards / cores) * cores
    return max(1, min_shards, min(cores, n_rows // (steps * MIN_STEP_ROWS)))


@contextmanager
def sharded(
    examples: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    seed: int,
    steps: int,
    count: int | None = None,
    standardize: bool = False,
    opening_steps: int = 1,
) -> Iterator[Shards]:
    """Assign examples to ``steps`` steps by a seeded hash of their keys, and cache them as shards.

    ``columns`` lists the inputs followed by the label. ``count`` defaults to the result of
    ``choose_shard_count``. ``opening_steps`` requests more steps for mini-batch epochs, and only
    applies if there are at least ``MIN_STEP_ROWS`` rows per step. In that case the keys also
    determine which examples share a block, so per-block sums round identically for any shard count.
    """
    summary = summarise(examples, columns, keys)
    if count is None:
        cores = examples.sparkSession.sparkContext.defaultParallelism
        count = choose_shard_count(summary.n_rows, steps, cores)
    is_batched = (
        opening_steps > steps and summary.n_rows >= opening_steps * MIN_STEP_ROWS
    )
    steps = opening_steps if is_batched else steps
    buckets_per_step = (
        math.ceil(summary.n_rows / (steps * _LOT_ROWS)) if is_batched else 1
    )

    def encode_block(block: Block) -> dict:
        bucket_id, inputs, labels = block
        if standardize:
            inputs = (inputs - summary.means[:-1, None]) / summary.spreads[:-1, None]
        return _compress_block(Block(bucket_id // buckets_per_step, inputs, labels))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_by_sample_key(batches, len(columns)):
            yield pa.RecordBatch.from_pylist([encode_block(block)])

    key_hash = assign_step(keys, seed, steps * buckets_per_step)
    bucket_id = (key_hash % steps * buckets_per_step + F.floor(key_hash / steps)).cast(
        "int"
    )
    df = examples.select(bucket_id.alias("_lot"), *dict.fromkeys([*keys, *columns]))
    df = (
        df.repartitionById(count, "_lot")
        if is_batched
        else df.repartition(count, *keys)
    )
    # Spark sorts fastest when the first sort key has few ties, as it can skip full row comparisons.
    sort_key = (
        F.col("_lot").cast("bigint") * 2**32 + F.hash(*keys) if is_batched else "_lot"
    )
    sorted_df = df.sortWithinPartitions(sort_key, *keys).select(
        "_lot", as_vector(columns).alias("row")
    )
    with cached(sorted_df.mapInArrow(encode_partition, _BLOCK_SCHEMA)) as blocks:
        yield Shards(blocks, summary, count, steps)

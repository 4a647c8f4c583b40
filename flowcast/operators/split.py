"""Deterministic random train/validation splits.

Rows are assigned by a seeded hash of their keys, so a split does not depend on row order or
partitioning, and a retried task produces the same assignment.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flowcast.operators.ordered import OrderedRows

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_FRACTION = 0.8
SEED = 42

# Maximum number of keys that a single task sorts to find the last training row.
MAX_BORDER_ROWS = 100_000

_HASH_BITS = 60
_BITS_PER_PASS = 8


def seeded_key_hash(keys: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudorandom integer in [0, 2 ** 60) that depends only on the keys and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _HASH_BITS)


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(VALIDATION)


def _as_ratio(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return Fraction(fraction).limit_denominator(10_000)


def training_size(size: str, fraction: float = TRAIN_FRACTION) -> Column:
    """Compute ``floor(fraction * size + 0.5)`` for a column, in integers to avoid rounding error."""
    numerator, denominator = _as_ratio(fraction).as_integer_ratio()
    return F.expr(f"(`{size}` * {2 * numerator} + {denominator}) DIV {2 * denominator}")


def split_approx(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` by thresholding the key hash, so assignments are stable as rows are added."""
    threshold = int(_as_ratio(fraction) * (1 << _HASH_BITS))
    return df.withColumn("split", _split_label(seeded_key_hash(keys, seed) < threshold))


def _count_by_hash_prefix(hashed_df: DataFrame, shift: int) -> dict[int, int]:
    """Count the rows for each hash prefix (``hash >> shift``), sorted by prefix."""
    return dict(
        sorted(hashed_df.groupBy(F.shiftright("_lot", shift)).count().collect())
    )


def _find_row_at_hash_rank(
    hashed_df: DataFrame, rank: int, shift: int, sizes: dict[int, int]
) -> Row:
    """Return the row with the ``rank``-th lowest hash.

    ``sizes`` is the result of ``_count_by_hash_prefix`` for ``shift``.
    """
    for bucket, size in sizes.items():
        if rank <= size:
            break
        rank -= size
    bucket_df = hashed_df.where(F.shiftright("_lot", shift) == bucket)
    if size <= MAX_BORDER_ROWS:
        return bucket_df.orderBy(*bucket_df.columns).offset(rank - 1).first()
    next_shift = shift - _BITS_PER_PASS
    if next_shift < 0:
        raise ValueError(f"The keys {hashed_df.columns[1:]} do not tell the rows apart")
    return _find_row_at_hash_rank(
        bucket_df, rank, next_shift, _count_by_hash_prefix(bucket_df, next_shift)
    )


def split_exact(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, with exactly ``floor(fraction * n + 0.5)`` training rows.

    The keys must be unique. The rows with the lowest hashes form the training set. Radix selection
    avoids a full sort or shuffle: a histogram of hash prefixes locates the bucket containing the
    cutoff, and that bucket is subdivided until it is small enough to sort. One pass over the keys
    handles 25 million rows, and three handle 1.6 trillion.
    """
    sort_columns = [seeded_key_hash(keys, seed).alias("_lot"), *keys]
    hashed_df = df.select(*sort_columns)
    shift = _HASH_BITS - _BITS_PER_PASS
    sizes = _count_by_hash_prefix(hashed_df, shift)
    n_train = math.floor(_as_ratio(fraction) * sum(sizes.values()) + Fraction(1, 2))
    if n_train == 0:
        return df.withColumn("split", F.lit(VALIDATION))
    cutoff = F.struct(
        *map(F.lit, _find_row_at_hash_rank(hashed_df, n_train, shift, sizes))
    )
    return df.withColumn(
        "split",
        _split_label(
            F.struct(*sort_columns) <= cutoff.cast(hashed_df.schema.toNullable())
        ),
    )


def split_exact_by_group(
    df: DataFrame,
    group_keys: Sequence[str],
    keys: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split``, equivalent to applying ``split_exact`` to each group.

    Also adds ``n_train`` and ``draw``, the row's zero-based index in its group's hash order. The
    first ``n_train`` rows in that order form the training set.
    """
    hashed_df = df.withColumn("_lot", seeded_key_hash(keys, seed))
    ranked_df = (
        OrderedRows.of(hashed_df, group_keys, ["_lot", *keys])
        .number("draw", "_size")
        .rows()
    )
    return (
        ranked_df.withColumn("n_train", training_size("_size", fraction))
        .withColumn("split", _split_label(F.expr("draw < n_train")))
        .drop("_lot", "_size")
    )

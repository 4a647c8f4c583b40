"""Null-safe lookup joins, using a broadcast or a salted shuffle depending on table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.operators.tasks import (
    shuffle_partitions_for_rows,
    default_shuffle_partitions,
)
from flowcast.sources.workspace import materialize

MAX_BROADCAST_SETTING = "spark.flowcast.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Per-row overhead in a broadcast hash table, excluding the column values.
_ROW_OVERHEAD_BYTES = 64
# Keys are counted per hash bucket so that hot key detection shuffles very little data.
_KEY_HASH_BUCKETS = 1 << 16
_SALT = "_salt"


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe key equality, and drop the key columns of ``lookup_df``."""
    key_aliases = {key: f"_figures_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``df`` so that both sides hash identically."""
    cast_keys = [
        F.col(field.name).try_cast(field.dataType) for field in df.select(*keys).schema
    ]
    return F.xxhash64(*cast_keys)


def _join_with_num_partitions(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Run a null-safe sort-merge join with ``num_partitions``, or Spark's default if higher."""
    if num_partitions <= default_shuffle_partitions(df.sparkSession):
        return join_null_safe(df, lookup_df.hint("merge"), keys, how)

    # Spark would push a semi or anti join below the repartition, so emulate these with an inner
    # or left join on the distinct keys.
    is_semi_or_anti = how.endswith(("semi", "anti"))
    left, right = (
        side.withColumn("_hash", _key_hash(df, keys)).repartition(
            num_partitions, "_hash"
        )
        for side in (df, lookup_df.select(*keys) if is_semi_or_anti else lookup_df)
    )
    key_aliases = {key: f"_figures_{key}" for key in [*keys, "_hash"]}
    right = (
        (right.distinct() if is_semi_or_anti else right)
        .withColumnsRenamed(key_aliases)
        .hint("merge")
    )

    # Combine the key predicates with ``least``: AND would make Spark reshuffle both sides.
    key_predicates = ", ".join(f"`{key}` <=> `{key_aliases[key]}`" for key in keys)
    join_condition = F.expr(f"_hash = _figures__hash AND least(true, {key_predicates})")
    if how.endswith("anti"):
        joined_df = left.join(right, join_condition, "left").where(
            "_figures__hash IS NULL"
        )
    else:
        joined_df = left.join(
            right, join_condition, "inner" if is_semi_or_anti else how
        )
    return joined_df.drop("_hash", *key_aliases.values())


def _partitions_per_hot_bucket(
    bucket_sizes: dict[int, int], num_partitions: int
) -> dict[int, int]:
    """Map each bucket that fills at least two average-sized partitions to the number it fills."""
    total_rows = sum(bucket_sizes.values())
    partition_counts = {
        bucket: size * num_partitions // total_rows
        for bucket, size in bucket_sizes.items()
    }
    return {bucket: count for bucket, count in partition_counts.items() if count > 1}


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe shuffle join, salting each hot key in proportion to its row count.

    ``how`` is inner, left, semi or anti. An extra scan of the keys in ``df`` detects the hot keys,
    whose lookup rows are replicated for each salt. The salt is derived from the input partition
    ID, so duplicate rows are also spread out and a retried task assigns the same salts.
    """
    bucket = F.pmod(_key_hash(df, keys), _KEY_HASH_BUCKETS).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    num_partitions = shuffle_partitions_for_rows(
        df.sparkSession, sum(bucket_sizes.values())
    )
    hot_buckets = _partitions_per_hot_bucket(bucket_sizes, num_partitions)
    if not hot_buckets:
        return _join_with_num_partitions(df, lookup_df, keys, how, num_partitions)

    salts_by_bucket = F.map_from_arrays(
        F.lit(list(hot_buckets)), F.lit(list(hot_buckets.values()))
    )
    num_salts = F.coalesce(F.try_element_at(salts_by_bucket, bucket), F.lit(1))
    salted_df = df.withColumn(_SALT, F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join_with_num_partitions(
        salted_df, replicated_df, [*keys, _SALT], how, num_partitions
    ).drop(_SALT)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
    extra_row_bytes: int = 0,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. Null keys match each other.

    The lookup table is broadcast only if it is known to be small, either from ``max_rows``, an
    upper bound guaranteed by the caller, or by materializing and counting it. Otherwise both
    sides are shuffled and hot keys are salted.

    ``extra_row_bytes`` accounts for strings and nested values in each lookup row.
    """
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    max_broadcast_rows = max_bytes // (
        _ROW_OVERHEAD_BYTES + 8 * len(lookup_df.columns) + extra_row_bytes
    )
    if max_rows is None or max_rows > max_broadcast_rows:
        lookup_df = materialize(lookup_df)
        max_rows = lookup_df.count()

    if max_rows <= max_broadcast_rows:
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return join_salted(df, lookup_df, keys, how)

"""Ranks and exact quantiles, computed from value counts when values repeat."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.operators.lookup import join_lookup
from flowcast.operators.ordered import OrderedRows, compute_group_sizes
from flowcast.sources.workspace import materialize


def _value_counts(df: DataFrame, column: str, keys: Sequence[str]) -> OrderedRows:
    """Return each group's distinct non-null values in order, with their counts in ``_ties``."""
    non_null_df = df.where(F.col(column).isNotNull())
    counts_df = non_null_df.groupBy(*keys, column).agg(F.expr("count(*) AS _ties"))
    return OrderedRows.of(materialize(counts_df), keys, [column])


def _cumulative_value_counts(
    df: DataFrame, column: str, keys: Sequence[str]
) -> OrderedRows:
    """Extend ``_value_counts`` with the row count ``_below`` each value and the group ``_size``."""
    return _value_counts(df, column, keys).running_total(
        F.col("_ties"), "_below", "_size"
    )


def _sorted_values(df: DataFrame, column: str, keys: Sequence[str]) -> OrderedRows:
    """Like ``_cumulative_value_counts``, but keep duplicate values as separate rows."""
    non_null_df = df.where(F.col(column).isNotNull()).select(*keys, column)
    indexed_df = materialize(
        non_null_df.withColumn("_row", F.monotonically_increasing_id())
    )
    return OrderedRows.of(indexed_df, keys, [column, "_row"]).number("_below", "_size")


def add_average_rank(
    df: DataFrame, column: str, output_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each value's 1-based rank in its group. Ties get their average rank; nulls get null."""
    if keys and not compute_group_sizes(df, keys).skewed:
        window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(column))
        average_rank = (F.rank().over(window) + F.count(column).over(window)) / 2
        return df.withColumn(
            output_column, F.when(F.col(column).isNotNull(), average_rank)
        )

    value_counts = _cumulative_value_counts(df, column, keys)
    ranks_df = value_counts.rows().select(
        *keys, column, F.expr("_below + (_ties + 1) / 2").alias(output_column)
    )
    return join_lookup(df, ranks_df, [*keys, column], "left", value_counts.sizes.total)


def add_dense_rank(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the 1-based dense rank of a column. Rows where the column is null are dropped."""
    value_counts = _value_counts(df, column, []).number("_position", "_size")
    ranks_df = value_counts.rows().select(
        column, (F.col("_position") + 1).alias(output_column)
    )
    return join_lookup(df, ranks_df, [column], max_rows=value_counts.sizes.total)


def interpolated_quantiles(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    count_column: str | None = None,
    mostly_distinct: bool = False,
) -> DataFrame:
    """Compute named exact quantiles per group, interpolated at ``probability * (n - 1)``.

    ``count_column`` names an optional output column for n. ``mostly_distinct`` is a performance
    hint that does not affect the result: it sorts the values without pre-aggregating duplicates,
    which would hold nearly all of a high-cardinality column in memory.
    """

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("_below") <= position, F.col(column).cast("double")))

    def quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    order_values = _sorted_values if mostly_distinct else _cumulative_value_counts
    grouped = order_values(df, column, keys).rows().groupBy(*keys)
    count_aggs = [F.max("_size").alias(count_column)] if count_column else []
    return grouped.agg(
        *count_aggs,
        *[
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )


def discrete_quantile(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    probability: Fraction,
    output_column: str,
) -> DataFrame:
    """Return each group's smallest value whose cumulative proportion is at least ``probability``."""
    meets_threshold = f"(_below + _ties) * {probability.denominator} >= _size * {probability.numerator}"
    counts_df = _cumulative_value_counts(df, column, keys).rows()
    return (
        counts_df.where(meets_threshold)
        .groupBy(*keys)
        .agg(F.min(column).alias(output_column))
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles per group, with exact ``n``, ``min_value`` and ``max_value``.

    Each quantile is a value from the group within ``rank_error * n`` ranks of the exact quantile.
    This takes one pass and shuffles only mergeable sketches.
    """
    summary_df = df.groupBy(*keys).agg(
        F.count(column).alias("n"),
        F.min(column).alias("min_value"),
        F.percentile_approx(
            column, list(probabilities.values()), round(1 / rank_error)
        ).alias("_found"),
        F.max(column).alias("max_value"),
    )
    quantiles = [
        F.get("_found", index).alias(name) for index, name in enumerate(probabilities)
    ]
    return summary_df.select(*keys, "n", "min_value", *quantiles, "max_value")

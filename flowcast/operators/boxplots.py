"""Box plot statistics: exact quartiles, fences, whiskers and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.numeric import all_finite
from flowcast.operators.lookup import join_lookup
from flowcast.operators.ordered import compute_group_sizes
from flowcast.operators.ranking import interpolated_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Values this close to a fence count as inside it, so rounding errors cannot create outliers.
FENCE_TOLERANCE = 1e-9

# Spark's exact percentile holds a group's distinct values in memory.
MAX_ROWS_IN_MEMORY = 1_000_000


def unpivot_measures(
    df: DataFrame, ids: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` into ``measure`` and ``reading`` columns, keeping only finite values."""
    long_df = df.unpivot(list(ids), list(measures), "measure", "reading")
    return long_df.where(all_finite(["reading"]))


def _with_quartiles(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    group_sizes = compute_group_sizes(df, keys)
    if group_sizes.skewed or group_sizes.largest > MAX_ROWS_IN_MEMORY:
        return join_lookup(
            df, interpolated_quantiles(df, column, keys, QUARTILES), keys
        )

    quartiles = F.percentile(column, list(QUARTILES.values())).over(
        Window.partitionBy(*keys)
    )
    quartile_cols = {name: F.get("_quartiles", i) for i, name in enumerate(QUARTILES)}
    return (
        df.withColumn("_quartiles", quartiles)
        .withColumns(quartile_cols)
        .drop("_quartiles")
    )


def with_fences(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Add each group's quartiles and fences, plus a ``side`` column marking low and high outliers.

    Values must be finite. The fences lie ``iqr_multiplier`` times the IQR below Q1 and above Q3.
    """
    fence_offset = (F.col("q3") - F.col("q1")) * iqr_multiplier
    fences_df = _with_quartiles(df, column, keys).withColumns(
        {
            "fence_low": F.col("q1") - fence_offset,
            "fence_high": F.col("q3") + fence_offset,
        }
    )
    value = F.col(column)
    side = F.when(value < F.col("fence_low") - FENCE_TOLERANCE, "low").when(
        value > F.col("fence_high") + FENCE_TOLERANCE, "high"
    )
    return fences_df.withColumn("side", side)


def box_outliers(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows of ``with_fences`` that fall outside the fences."""
    return with_fences(df, column, keys, iqr_multiplier).where("side IS NOT NULL")


def box_stats(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute box plot statistics per group. Whiskers end at the most extreme non-outliers."""
    inlier_value = F.when(F.col("side").isNull(), F.col(column))
    return (
        with_fences(df, column, keys, iqr_multiplier)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.count("side").alias("n_outliers"),
        )
    )

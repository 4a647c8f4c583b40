"""Min-max scaling, with bounds that can be saved and applied to new data.

A constant column scales to 0, so that rows from a period without rain are not dropped. Values
outside the bounds are not clipped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions import ColumnOrName, as_column
from flowcast.functions.numeric import finite
from flowcast.operators.lookup import join_lookup
from flowcast.sources.outputs import resolve_published_path
from flowcast.sources.tables import create_small_dataframe

BOUNDS_SCHEMA = "column_name STRING, n BIGINT, min_value DOUBLE, max_value DOUBLE"

_RANGE_BYTES = 40


class ColumnRange(NamedTuple):
    """The count, min and max of a column's finite values. Min and max are None if ``n`` is 0."""

    n: int
    min_value: float | None
    max_value: float | None

    def scale(self, column: ColumnOrName) -> Column:
        """Scale a column so that this range maps to [0, 1]. An empty range yields null."""
        value = as_column(column)
        if self.min_value is None:
            return F.lit(None).cast("double")
        if self.min_value == self.max_value:
            return F.when(value.isNotNull(), 0.0)
        return (value - self.min_value) / (self.max_value - self.min_value)

    def unscale(self, column: ColumnOrName) -> Column:
        """Convert a scaled column back to its original units."""
        if self.min_value is None:
            return F.lit(None).cast("double")
        return as_column(column) * (self.max_value - self.min_value) + self.min_value


def range_aggregate(n: Column, min_value: Column, max_value: Column) -> Column:
    """Combine count, min and max aggregates into a struct with the fields of ``ColumnRange``."""
    return F.struct(
        F.coalesce(n, F.lit(0)).alias("n"),
        min_value.cast("double").alias("min_value"),
        max_value.cast("double").alias("max_value"),
    )


def _finite_range_aggregates(columns: Sequence[str]) -> list[Column]:
    finite_values = {name: finite(name) for name in columns}
    return [
        range_aggregate(F.count(value), F.min(value), F.max(value)).alias(name)
        for name, value in finite_values.items()
    ]


@dataclass(frozen=True)
class Bounds:
    """Fitted ranges, keyed by column name."""

    ranges: Mapping[str, ColumnRange]

    def __getitem__(self, name: str) -> ColumnRange:
        return self.ranges[name]

    @classmethod
    def aggregate(cls, df: DataFrame, range_aggs: Sequence[Column]) -> Self:
        """Evaluate aliased ``range_aggregate`` columns in one pass."""
        [row] = df.agg(*range_aggs).collect()
        return cls({name: ColumnRange(*stats) for name, stats in row.asDict().items()})

    @classmethod
    def from_table(cls, bounds_df: DataFrame) -> Self:
        """Build bounds from the output of ``to_table``, which has one row per scaled column."""
        return cls({name: ColumnRange(*stats) for name, *stats in bounds_df.collect()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_table(
            spark.read.schema(BOUNDS_SCHEMA).parquet(
                resolve_published_path(spark, path)
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *column_range) for name, column_range in self.ranges.items()]
        return create_small_dataframe(spark, rows, BOUNDS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).write.parquet(path)


def fit_minmax_bounds(df: DataFrame, columns: Sequence[str]) -> Bounds:
    """Fit bounds on the finite values of the columns."""
    return Bounds.aggregate(df, _finite_range_aggregates(columns))


def minmax_scale(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Scale each column in ``bounds``. Non-finite values become null."""
    return df.withColumns(
        {
            name: column_range.scale(finite(name))
            for name, column_range in bounds.ranges.items()
        }
    )


def minmax_unscale(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Invert ``minmax_scale``."""
    return df.withColumns(
        {
            name: column_range.unscale(name)
            for name, column_range in bounds.ranges.items()
        }
    )


def fit_group_bounds(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Fit bounds per group, returning the keys and a ``bounds`` struct with one range per column."""
    return df.groupBy(*keys).agg(
        F.struct(*_finite_range_aggregates(columns)).alias("bounds")
    )


def with_group_bounds(
    df: DataFrame, bounds_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the materialized output of ``fit_group_bounds`` to ``df``, dropping unmatched rows."""
    row_bytes = _RANGE_BYTES * len(bounds_df.schema["bounds"].dataType)
    return join_lookup(
        df,
        bounds_df.select(*keys, "bounds"),
        keys,
        "inner",
        bounds_df.count(),
        row_bytes,
    )


def scale_by_group(column: str, name: str) -> Column:
    """Scale ``column`` using the range ``name`` in the struct added by ``with_group_bounds``."""
    min_value = f"bounds.{name}.min_value"
    max_value = f"bounds.{name}.max_value"
    offset = f"(`{column}` - {min_value})"
    return F.expr(
        f"CASE WHEN {max_value} > {min_value} THEN {offset} / ({max_value} - {min_value}) "
        f"WHEN {offset} IS NOT NULL THEN 0 END"
    )


def unscale_by_group(column: str, name: str) -> Column:
    """Invert ``scale_by_group``."""
    min_value = f"bounds.{name}.min_value"
    max_value = f"bounds.{name}.max_value"
    return F.expr(f"`{column}` * ({max_value} - {min_value}) + {min_value}")

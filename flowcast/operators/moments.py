"""Sufficient statistics (means and cross products) for correlation and least squares."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.numeric import all_finite
from flowcast.sources.tables import create_small_dataframe

# Allows 100 years of daily groups. Each group takes about 1 KB on the driver.
MAX_GROUPS_SETTING = "spark.flowcast.maxMomentGroups"
MAX_GROUPS = 36_600


@dataclass(frozen=True, eq=False)
class Moments:
    """Sums and cross products of column values, centered on ``origin``.

    The origin is close to the mean, which avoids precision loss when a column's variance is small
    relative to its magnitude. Moments with the same origin can be merged by adding them.
    """

    columns: tuple[str, ...]
    origin: np.ndarray
    n: int
    sums: np.ndarray
    products: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def __add__(self, other: Self) -> Self:
        return replace(
            self,
            n=self.n + other.n,
            sums=self.sums + other.sums,
            products=self.products + other.products,
            least=np.minimum(self.least, other.least),
            greatest=np.maximum(self.greatest, other.greatest),
        )

    @property
    def means(self) -> np.ndarray:
        return self.origin + self.sums / self.n

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix. Entries for a constant column are exactly 0."""
        mean_offsets = self.sums / self.n
        is_varying = self.least < self.greatest
        return (
            self.products / self.n - np.outer(mean_offsets, mean_offsets)
        ) * np.outer(is_varying, is_varying)


def _aggregate_vectors_by_group(
    df: DataFrame, group_by: Column, **aggregates: Sequence[str]
) -> dict[Any, dict]:
    """Collect each group's row count ``n`` and each named list of SQL aggregates as a vector."""
    arrays = [
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in aggregates.items()
    ]
    aggregated_df = df.groupBy(group_by.alias("group")).agg(
        F.expr("count(*) AS n"), *arrays
    )
    max_groups = int(df.sparkSession.conf.get(MAX_GROUPS_SETTING, str(MAX_GROUPS)))
    rows = aggregated_df.orderBy("group").take(max_groups + 1)
    if len(rows) > max_groups:
        raise ValueError(
            f"To keep the moments of over {max_groups} groups, raise {MAX_GROUPS_SETTING}"
        )
    return {
        row.group: {"n": row.n} | {name: np.array(row[name]) for name in aggregates}
        for row in rows
    }


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_by: Column
) -> dict[Any, Moments]:
    """Compute the moments for each value of ``group_by``, such as a date, in ascending order.

    Only rows where all ``columns`` are finite are used. This takes two passes: the first finds
    the origin, which is the first group's mean, and the second sums the cross products.
    """
    finite_df = df.where(all_finite(columns))
    values = [f"double(`{name}`)" for name in columns]
    stats_by_group = _aggregate_vectors_by_group(
        finite_df,
        group_by,
        means=[f"avg({value})" for value in values],
        least=[f"min({value})" for value in values],
        greatest=[f"max({value})" for value in values],
    )
    if not stats_by_group:
        return {}

    origin = next(iter(stats_by_group.values()))["means"]
    offsets = [
        f"({value} - {center!r}D)"
        for value, center in zip(values, origin.tolist(), strict=True)
    ]
    upper_indices = np.triu_indices(len(columns))
    totals_by_group = _aggregate_vectors_by_group(
        finite_df,
        group_by,
        sums=[f"sum({offset})" for offset in offsets],
        products=[
            f"sum({offsets[i]} * {offsets[j]})"
            for i, j in zip(*upper_indices, strict=True)
        ],
    )

    def build_moments(totals: dict, stats: dict) -> Moments:
        products = np.empty((len(columns), len(columns)))
        products[upper_indices] = products.T[upper_indices] = totals["products"]
        min_max = stats["least"], stats["greatest"]
        return Moments(
            tuple(columns), origin, totals["n"], totals["sums"], products, *min_max
        )

    return {
        group: build_moments(totals, stats_by_group[group])
        for group, totals in totals_by_group.items()
    }


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of the rows where all ``columns`` are finite, or None if there are none."""
    return compute_moments_by_group(df, columns, F.lit("all")).get("all")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns, or null if either is constant."""
    moments = compute_moments(df, columns)
    covariance = (
        moments.covariance if moments else np.zeros((len(columns), len(columns)))
    )

    def correlation(i: int, j: int) -> float | None:
        if min(covariance[i, i], covariance[j, j]) <= 0:
            return None
        stddev_product = math.sqrt(covariance[i, i]) * math.sqrt(covariance[j, j])
        return float(np.clip(covariance[i, j] / stddev_product, -1, 1))

    rows = [
        (columns[i], columns[j], moments.n if moments else 0, correlation(i, j))
        for i, j in combinations(range(len(columns)), 2)
    ]
    schema = "column_a STRING, column_b STRING, n BIGINT, correlation DOUBLE"
    return create_small_dataframe(df.sparkSession, rows, schema)

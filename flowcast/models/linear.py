"""Ordinary least squares regression from moments aggregated by Spark.

MLlib's ``LinearRegression`` falls back to an approximate solver when inputs are collinear, and
rescans the table for every fit. One set of moments gives the exact fit, and its error, for any
subset of inputs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, SparkSession

from flowcast.functions.neural import weighted_sum
from flowcast.operators.moments import Moments
from flowcast.sources.outputs import resolve_published_path
from flowcast.sources.tables import create_small_dataframe

LINEAR_SCHEMA = "intercept DOUBLE, inputs ARRAY<STRING>, coefficients ARRAY<DOUBLE>"

# Directions with less than this fraction of the largest variance are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per input column."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls, moments: Moments | None, input_cols: Sequence[str], label_col: str
    ) -> Self:
        """Fit by least squares. Constant inputs get 0, and collinear inputs share their effect."""
        coefficients = dict.fromkeys(input_cols, 0.0)
        if moments is None:
            return cls(0.0, coefficients)

        covariance = moments.covariance
        label_idx = moments.columns.index(label_col)
        active_indices = [
            idx
            for idx in map(moments.columns.index, input_cols)
            if covariance[idx, idx] > 0
        ]
        stddevs = np.sqrt(covariance.diagonal()[active_indices])
        correlation = covariance[np.ix_(active_indices, active_indices)] / np.outer(
            stddevs, stddevs
        )
        scaled_slopes, *_ = np.linalg.lstsq(
            correlation,
            covariance[active_indices, label_idx] / stddevs,
            rcond=COLLINEARITY_TOLERANCE,
        )
        slopes = scaled_slopes / stddevs
        coefficients.update(
            zip(
                [moments.columns[idx] for idx in active_indices],
                slopes.tolist(),
                strict=True,
            )
        )
        return cls(
            float(moments.means[label_idx] - slopes @ moments.means[active_indices]),
            coefficients,
        )

    def half_mse(self, moments: Moments | None, label_col: str) -> float | None:
        """Return half the mean squared error over the rows summarized by ``moments``."""
        if moments is None:
            return None
        coefs_by_col = {**self.coefficients, label_col: -1.0}
        error_coefs = np.array(
            [coefs_by_col.get(name, 0.0) for name in moments.columns]
        )
        bias = self.intercept + error_coefs @ moments.means
        return (
            float(max(error_coefs @ moments.covariance @ error_coefs, 0.0) + bias**2)
            / 2
        )

    def prediction(self) -> Column:
        return weighted_sum(self.intercept, self.coefficients.items())

    def save(self, spark: SparkSession, path: str) -> None:
        row = (
            self.intercept,
            list(self.coefficients),
            list(self.coefficients.values()),
        )
        create_small_dataframe(spark, [row], LINEAR_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        [row] = (
            spark.read.schema(LINEAR_SCHEMA)
            .parquet(resolve_published_path(spark, path))
            .collect()
        )
        return cls(row.intercept, dict(zip(row.inputs, row.coefficients, strict=True)))

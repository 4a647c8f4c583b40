"""Prediction error metrics for scored rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from flowcast.functions.numeric import half_mse, half_squared_error, mape
from flowcast.operators.split import TRAIN, VALIDATION
from flowcast.sources.tables import create_small_dataframe


def group_by_with_empty_groups(
    df: DataFrame, column: str, group_names: Iterable[str]
) -> GroupedData:
    """Group by a string column, including every group in ``group_names`` even if it is empty.

    Each listed group is padded with one row of nulls, which column aggregates ignore.
    """
    padding_df = create_small_dataframe(
        df.sparkSession, [[name] for name in group_names], f"{column} STRING"
    )
    return df.unionByName(padding_df, allowMissingColumns=True).groupBy(column)


def error_metrics(
    label_col: str, prediction_col: str, unscaled: tuple[str, str] | None = None
) -> list[Column]:
    """Return aggregate expressions for ``n``, ``n_zero``, ``half_mse`` and ``mape``.

    Scaling maps the minimum label to 0, which distorts percentage errors. ``unscaled`` can name the
    label and prediction columns in original units, for ``mape`` and ``n_zero`` (the rows it skips).
    """
    actual_col, forecast_col = unscaled or (label_col, prediction_col)
    return [
        F.count(prediction_col).alias("n"),
        F.count_if(F.col(actual_col) == 0).alias("n_zero"),
        half_mse(label_col, prediction_col).alias("half_mse"),
        mape(actual_col, forecast_col).alias("mape"),
    ]


def compute_errors_by_split(
    grouped: GroupedData, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute each group's row count and half MSE for the training and validation splits."""
    error = half_squared_error(label_col, prediction_col)
    masks = {split: F.col("split") == split for split in (TRAIN, VALIDATION)}
    return grouped.agg(
        *[F.count_if(mask).alias(f"n_{split}") for split, mask in masks.items()],
        *[
            F.avg(F.when(mask, error)).alias(f"{split}_half_mse")
            for split, mask in masks.items()
        ],
    )

"""Activation functions and fully connected layers as column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcast.functions import ColumnOrName, as_column

# A constant, or a SQL expression for a per-row weight.
Weight = float | str


def sigmoid(column: ColumnOrName) -> Column:
    """Apply the logistic function, which saturates at 0 and 1 instead of overflowing."""
    return 1 / (1 + F.exp(-as_column(column)))


ACTIVATION_FUNCTIONS = {"logistic": sigmoid, "tanh": F.tanh}


def _as_sql(weight: Weight) -> str:
    return weight if isinstance(weight, str) else f"{float(weight)!r}D"


def weighted_sum(bias: Weight, weights: Iterable[tuple[str, Weight]]) -> Column:
    """Return the weighted sum of the named columns plus the bias."""
    terms = [f"{_as_sql(weight)} * `{name}`" for name, weight in weights]
    return F.expr(" + ".join([_as_sql(bias), *terms]))


def dense_layer(
    input_cols: Sequence[str], neurons: Iterable[Sequence[Weight]], activation: str
) -> list[Column]:
    """Return one output column per neuron. Each neuron is a bias, then one weight per input."""
    activation_fn = ACTIVATION_FUNCTIONS[activation]
    return [
        activation_fn(weighted_sum(bias, zip(input_cols, weights, strict=True)))
        for bias, *weights in neurons
    ]

"""Null and finiteness checks, and forecast error metrics."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcast.functions import ColumnOrName, as_column


def _is_finite(name: str) -> str:
    """Build a SQL finiteness check. Spark sorts NaN above infinity, so ``<`` excludes both."""
    return f"abs(double(`{name}`)) < double('inf')"


def finite(name: str) -> Column:
    """Return the named column with NaN and infinite values replaced by null."""
    return F.expr(f"IF({_is_finite(name)}, `{name}`, NULL)")


def all_finite(names: Iterable[str]) -> Column:
    """Return true if all named columns are finite, and false or null otherwise."""
    return F.expr(" AND ".join(map(_is_finite, names)))


def all_present(names: Iterable[str]) -> Column:
    """Return true if no named column is null. Unlike ``na.drop``, this pushes down to Parquet."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def half_squared_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return half the squared error per row, which is the networks' training loss."""
    error = as_column(label).cast("double") - as_column(prediction)
    return error * error / 2


def relative_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the absolute error per row as a fraction of the label, or null if the label is 0."""
    actual = as_column(label).cast("double")
    return F.abs(F.try_divide(actual - as_column(prediction), actual))


def half_mse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Aggregate function: return half the mean squared error."""
    return F.avg(half_squared_error(label, prediction))


def mape(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Aggregate function: return the MAPE as a fraction, ignoring rows whose label is 0."""
    return F.avg(relative_error(label, prediction))

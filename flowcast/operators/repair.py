"""Imputation of sentinel values that mark missing sensor readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.numeric import all_present, finite
from flowcast.operators.ordered import OrderedRows
from flowcast.schemas import MEASURES, WIND_SENTINEL

OBSERVATION_ORDER = ("obs_date", "obs_hour", "obs_id")


def with_valid_neighbours(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order: Sequence[str],
    sentinel: float,
) -> DataFrame:
    """Add ``valid_before`` and ``valid_after``: the nearest valid readings in each row's group."""
    masked_df = df.withColumn("_valid", F.nullif(finite(column), F.lit(sentinel)))
    ordered = OrderedRows.of(masked_df, keys, order).nearest(
        "_valid", "valid_before", "valid_after"
    )
    return ordered.rows().drop("_valid")


def mean_of_neighbours() -> Column:
    """Average ``valid_before`` and ``valid_after``, falling back to whichever is non-null."""
    return F.expr(
        "coalesce((valid_before + valid_after) / 2, valid_before, valid_after)"
    )


def impute_sentinel(
    df: DataFrame,
    column: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    sentinel: float = WIND_SENTINEL,
) -> DataFrame:
    """Replace each sentinel with the mean of its nearest valid neighbours; add ``was_sentinel``.

    Imputed values are never used as neighbours, so consecutive sentinels get the same value.
    Non-finite readings become null.
    """
    is_sentinel = F.col(column).eqNullSafe(sentinel)
    imputed = F.when(is_sentinel, mean_of_neighbours()).otherwise(finite(column))
    return (
        with_valid_neighbours(df, column, keys, order, sentinel)
        .withColumns({column: imputed, "was_sentinel": is_sentinel})
        .drop("valid_before", "valid_after")
    )


def filter_dated_observations(weather: DataFrame) -> DataFrame:
    """Keep the observations that have both a date and an hour."""
    return weather.where(all_present(["obs_date", "obs_hour"]))


def repair_wind_direction(
    weather: DataFrame, keys: Sequence[str] = ("area_id",)
) -> DataFrame:
    """Drop undated observations and impute wind direction sentinels, by default per area.

    This uses the arithmetic mean rather than the circular mean because the models treat
    direction as a linear feature: 350 and 10 average to 180.
    """
    return impute_sentinel(
        filter_dated_observations(weather), "wind_direction", OBSERVATION_ORDER, keys
    )


def clean_weather(weather: DataFrame) -> DataFrame:
    """Prepare observations for a model: impute wind direction and null out non-finite measures."""
    imputed_df = repair_wind_direction(weather).drop("was_sentinel")
    return imputed_df.withColumns({name: finite(name) for name in MEASURES})

"""Build the forecast model's ten input features and label from window counts and weather."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.clock import format_window_label
from flowcast.functions.numeric import all_present
from flowcast.operators.joins import aggregate_hourly_volumes, join_weather
from flowcast.operators.lags import (
    PREVIOUS_WINDOW_LAG,
    SAME_SLOT_LAG,
    Scope,
    order_by_time,
)
from flowcast.operators.repair import clean_weather
from flowcast.operators.scaling import Bounds, range_aggregate
from flowcast.schemas import (
    INPUTS,
    LABEL,
    LAGS,
    MEASURES,
    MINUTES_PER_DAY,
    SCALED_COLUMNS,
    SERIES,
)
from flowcast.session import run_concurrently
from flowcast.sources.workspace import materialize

PAIR_KEYS = ("count_id", "obs_id")
PAIR_ORDER = ("window_start", *PAIR_KEYS)
FEATURE_COLUMNS = (*PAIR_KEYS, *SERIES, "window_start", *MEASURES, *LAGS, LABEL)

# The unscaled vehicle count, kept alongside the label for evaluating forecasts.
VEHICLES = "vehicles"


class FeatureSet(NamedTuple):
    """Complete examples, including their keys and ``vehicles``, and their scaling bounds."""

    rows: DataFrame
    bounds: Bounds


def join_counts_with_weather(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each count to every cleaned weather observation whose time range covers it.

    Counts aggregated from passages have one row per window, so they need no ``count_id``.
    """
    if "count_id" not in counts.columns:
        counts = counts.withColumn("count_id", F.lit(0).cast("bigint"))
    joined = join_weather(counts, clean_weather(weather))
    return joined.select(*PAIR_KEYS, *SERIES, "window_start", *SCALED_COLUMNS)


def build_joined_table(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the unscaled count-weather table for analysts, with window label and calendar columns."""
    return join_counts_with_weather(counts, weather).select(
        *PAIR_KEYS,
        "area_id",
        "direction",
        format_window_label("window_start").alias("time_window"),
        "tollgate_id",
        "volume",
        F.to_date("window_start").alias("window_date"),
        F.hour("window_start").alias("window_hour"),
        F.minute("window_start").alias("window_minute"),
        *MEASURES,
    )


def pair_bounds(counts: DataFrame, weather: DataFrame) -> Bounds:
    """Compute the scaling bounds of the ``join_counts_with_weather`` output.

    Uses hourly aggregates to avoid the row-level join.
    """
    hourly = join_weather(aggregate_hourly_volumes(counts), clean_weather(weather))
    volume_agg = range_aggregate(
        F.sum("n_volumes"), F.min("min_volume"), F.max("max_volume")
    )
    measure_aggs = [
        range_aggregate(
            F.expr(f"sum(n_counts) FILTER (WHERE {name} IS NOT NULL)"),
            F.min(name),
            F.max(name),
        ).alias(name)
        for name in MEASURES
    ]
    return Bounds.aggregate(hourly, [volume_agg.alias(LABEL), *measure_aggs])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Select the keys, inputs and label, dropping rows in which any of them is missing."""
    return df.where(all_present(FEATURE_COLUMNS)).select(*FEATURE_COLUMNS)


def add_lag_features(joined: DataFrame, scope: Scope = "series") -> DataFrame:
    """Add both lag features to the joined count-weather rows and drop incomplete rows.

    With series scope, a row with a missing measure still supplies its volume as a lag for later
    rows. With global scope, such rows are dropped after the first lag and do not feed the second.
    """
    if scope == "series":
        ordered = order_by_time(joined, PAIR_ORDER, is_costly=True)
        lagged = ordered.lag(
            PREVIOUS_WINDOW_LAG, SAME_SLOT_LAG, max_subgroups=MINUTES_PER_DAY
        )
        return drop_incomplete(lagged.rows())
    required_columns = [name for name in FEATURE_COLUMNS if name != SAME_SLOT_LAG.name]
    return drop_incomplete(
        order_by_time(materialize(joined), PAIR_ORDER, scope)
        .lag(PREVIOUS_WINDOW_LAG)
        .where(all_present(required_columns))
        .lag(SAME_SLOT_LAG, max_subgroups=MINUTES_PER_DAY)
        .rows()
    )


def unscaled_examples(
    counts: DataFrame, weather: DataFrame, scope: Scope = "series"
) -> DataFrame:
    """Run the steps that need no scaling bounds: clean the weather, join it and add lags."""
    return add_lag_features(join_counts_with_weather(counts, weather), scope)


def scale_examples(
    examples: DataFrame, scale_fn: Callable[[str, str], Column]
) -> DataFrame:
    """Scale the measures, lags and label, keeping the unscaled count as ``vehicles``.

    ``scale_fn`` takes a column name and the name of the bounds that apply to it.
    """
    bounds_names = {
        **{name: name for name in SCALED_COLUMNS},
        **dict.fromkeys(LAGS, LABEL),
    }
    scaled = {column: scale_fn(column, name) for column, name in bounds_names.items()}
    return examples.withColumns({**scaled, VEHICLES: F.col(LABEL)})


def scaled_features(examples: DataFrame, bounds: Bounds) -> FeatureSet:
    """Scale the output of ``unscaled_examples``. Return no rows if any column lacks bounds."""
    scaled = scale_examples(examples, lambda column, name: bounds[name].scale(column))
    has_all_bounds = all(bounds[name].n for name in SCALED_COLUMNS)
    return FeatureSet(scaled.where(F.lit(has_all_bounds)), bounds)


def build_features(
    counts: DataFrame,
    weather: DataFrame,
    bounds: Bounds | None = None,
    scope: Scope = "series",
) -> FeatureSet:
    """Clean the weather, join it to the counts, add lag features and scale the result.

    If ``bounds`` is omitted, it is fitted on this data. For a later period, pass the training
    bounds so the inputs are on the scale the model was trained on. The joined rows are
    materialized only if a series is too large for one task. The counts are read three times, so
    materialize them first if they are expensive to compute.
    """
    examples, fitted_bounds = run_concurrently(
        counts.sparkSession,
        lambda: unscaled_examples(counts, weather, scope),
        lambda: bounds or pair_bounds(counts, weather),
    )
    return scaled_features(examples, fitted_bounds)


def assemble_features(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys, a ``features`` array of the ten inputs in model order, and the ``label``."""
    return examples.select(
        *keys, F.array(*INPUTS).alias("features"), F.col(LABEL).alias("label")
    )

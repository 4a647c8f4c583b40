"""Forecast vehicle counts and evaluate forecast accuracy."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.clock import add_minutes, minute_of_day
from flowcast.functions.numeric import all_present, half_mse, mape
from flowcast.models.network import Network
from flowcast.models.scoring import predict_multi_step, predict_all
from flowcast.models.store import load_networks
from flowcast.operators.errors import error_metrics, group_by_with_empty_groups
from flowcast.operators.joins import (
    filter_complete_observations,
    get_latest_observations,
)
from flowcast.operators.lags import last_per_slot, with_lags
from flowcast.operators.lookup import join_lookup
from flowcast.operators.ranking import discrete_quantile, interpolated_quantiles
from flowcast.operators.repair import clean_weather
from flowcast.operators.scaling import Bounds
from flowcast.operators.split import TEST, TRAIN
from flowcast.plans.features import PAIR_KEYS, VEHICLES, FeatureSet, build_features
from flowcast.plans.preparation import ParsedInputs
from flowcast.schemas import (
    LABEL,
    MEASURES,
    SERIES,
    WINDOW_KEYS,
    WINDOW_MINUTES,
    WINDOWS_PER_HOUR,
)
from flowcast.sources.lines import read_lines
from flowcast.sources.readers import read_features

RUSH_QUANTILE = Fraction(9, 10)
STEPS_AHEAD = 2 * WINDOWS_PER_HOUR
INTERVAL_QUANTILES = {"lower_bound": 0.05, "upper_bound": 0.95}

# A count within this tolerance of an interval bound is treated as covered.
_BOUND_TOLERANCE = 1e-6
_NAME_BYTES = 32

_WINDOW_KEYS = ("model_name", *PAIR_KEYS, *SERIES, "window_start")


def filter_complete_counts(counts: DataFrame) -> DataFrame:
    """Drop counts with a missing series key, window start or volume."""
    return counts.where(all_present([*SERIES, "window_start", "volume"]))


def _predict_and_unscale(
    features: FeatureSet, networks: Sequence[Network]
) -> DataFrame:
    scored = predict_all(features.rows, networks)
    return scored.withColumn("forecast", features.bounds[LABEL].unscale("prediction"))


def forecast_vehicle_counts(
    features: FeatureSet, networks: Sequence[Network]
) -> DataFrame:
    """Return the observed ``volume`` and each network's ``forecast`` per window, both unscaled."""
    observed = F.col(VEHICLES).alias("volume")
    return _predict_and_unscale(features, networks).select(
        *_WINDOW_KEYS, observed, "forecast"
    )


def score_features(features: FeatureSet, networks: Sequence[Network]) -> DataFrame:
    """Compute each network's ``half_mse`` on scaled labels and ``mape`` on vehicle counts."""
    scored = _predict_and_unscale(features, networks)
    by_model = group_by_with_empty_groups(
        scored, "model_name", [network.name for network in networks]
    )
    return by_model.agg(
        *error_metrics(LABEL, "prediction", unscaled=(VEHICLES, "forecast"))
    )


def score_test_set(
    counts: DataFrame, weather: DataFrame, bounds: Bounds, networks: Sequence[Network]
) -> DataFrame:
    """Build features from a test period's counts and weather, then run ``score_features``."""
    return score_features(build_features(counts, weather, bounds), networks)


def score_test_files(
    spark: SparkSession,
    count_folder: str,
    weather_folder: str,
    model_folder: str,
    period: str = TEST,
) -> DataFrame:
    """Score raw count and weather files with the networks and bounds saved in a model folder.

    The ``test`` period selects the files under ``is_test=true``; ``train`` selects all others.
    """
    if period not in (TRAIN, TEST):
        raise ValueError(f"period must be {TRAIN!r} or {TEST!r}, not {period!r}")
    bounds = Bounds.load(spark, f"{model_folder}/bounds")
    networks = load_networks(spark, f"{model_folder}/networks")
    lines = read_lines(spark, count_folder), read_lines(spark, weather_folder)
    return score_test_set(
        *ParsedInputs.from_lines(*lines).period(period == TEST), bounds, networks
    )


def score_examples(examples: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Compute each network's error metrics on complete examples, in scaled label units."""
    scored = predict_all(examples, networks)
    by_model = group_by_with_empty_groups(
        scored, "model_name", [network.name for network in networks]
    )
    return by_model.agg(*error_metrics(LABEL, "prediction"))


def score_feature_files(
    spark: SparkSession, matrix_folder: str, model_folder: str
) -> DataFrame:
    """Score feature matrix files with the networks saved in a model folder."""
    networks = load_networks(spark, f"{model_folder}/networks")
    return score_examples(read_features(spark, matrix_folder), networks)


def errors_by_series_hour(forecasts: DataFrame) -> DataFrame:
    """Compute bias and error metrics on vehicle counts per model, series and hour of day."""
    by_hour = forecasts.groupBy(
        "model_name", *SERIES, F.hour("window_start").alias("hour_of_day")
    )
    return by_hour.agg(
        F.expr("count(*) AS n"),
        F.expr("avg(forecast - volume) AS bias"),
        half_mse("volume", "forecast").alias("half_mse"),
        mape("volume", "forecast").alias("mape"),
    )


def with_prediction_intervals(
    forecasts: DataFrame, past_forecasts: DataFrame
) -> DataFrame:
    """Add prediction intervals based on past residuals for the same model, series and hour.

    Both inputs come from ``forecast_vehicle_counts``. The interval spans the 5th to 95th
    percentile of the ``n_residuals`` residuals, and ``covered`` indicates whether it contains the
    observed count. The bounds are null if there are no matching past forecasts.
    """
    keys = ["model_name", *SERIES, "hour"]
    hour = F.hour("window_start").alias("hour")
    residuals = past_forecasts.select(
        "*", hour, F.expr("volume - forecast AS residual")
    )
    quantiles = interpolated_quantiles(
        residuals,
        "residual",
        keys,
        INTERVAL_QUANTILES,
        "n_residuals",
        mostly_distinct=True,
    )
    intervals = join_lookup(
        forecasts.select("*", hour),
        quantiles,
        keys,
        "left",
        extra_row_bytes=_NAME_BYTES,
    )
    intervals = intervals.withColumns(
        {bound: F.col("forecast") + F.col(bound) for bound in INTERVAL_QUANTILES}
    )
    is_covered = f"volume BETWEEN lower_bound - {_BOUND_TOLERANCE} AND upper_bound + {_BOUND_TOLERANCE}"
    return (
        intervals.drop("hour")
        .fillna({"n_residuals": 0})
        .withColumn("covered", F.expr(is_covered))
    )


def build_rush_alerts(
    forecasts: DataFrame, history: DataFrame, quantile: Fraction = RUSH_QUANTILE
) -> DataFrame:
    """Return windows with a forecast or observed rush, classified as hit, false alarm or miss.

    A series' ``rush_level`` threshold is the given ``quantile`` of its historical counts.
    """
    thresholds = discrete_quantile(history, "volume", SERIES, quantile, "rush_level")
    outcome = F.expr(
        """CASE WHEN forecast > rush_level AND volume > rush_level THEN 'hit'
                WHEN forecast > rush_level THEN 'false_alarm'
                WHEN volume > rush_level THEN 'miss' END AS outcome"""
    )
    with_thresholds = join_lookup(forecasts, thresholds, SERIES)
    alerts = with_thresholds.select(
        *_WINDOW_KEYS, "rush_level", "volume", "forecast", outcome
    )
    return alerts.where("outcome IS NOT NULL")


def get_latest_series_state(latest_per_slot: DataFrame) -> DataFrame:
    """Aggregate the latest count in each time-of-day slot into one state row per series.

    The result has the series' ``last_start`` and ``last_volume``, and ``by_slot``, a map from
    minute of day to volume with at most 1440 entries.
    """
    entry = F.struct(minute_of_day("window_start"), "volume")
    return latest_per_slot.groupBy(*SERIES).agg(
        F.max("window_start").alias("last_start"),
        F.max_by("volume", "window_start").alias("last_volume"),
        F.map_from_entries(F.collect_list(entry)).alias("by_slot"),
    )


def forecast_from_series_state(
    series_state: DataFrame, bounds: Bounds, networks: Sequence[Network], steps: int
) -> DataFrame:
    """Forecast the next ``steps`` windows of each series from its latest state.

    ``series_state`` is the output of ``get_latest_series_state`` plus the unscaled weather
    measures to assume for every step.
    """
    volume_bounds = bounds[LABEL]
    scaled = series_state.withColumns(
        {name: bounds[name].scale(name) for name in MEASURES}
    )
    scaled = scaled.withColumn("last_volume", volume_bounds.scale("last_volume"))
    window_starts = [
        add_minutes("last_start", step * WINDOW_MINUTES) for step in range(1, steps + 1)
    ]
    predictions = predict_multi_step(
        scaled.where(all_present([*MEASURES, "last_volume"])),
        networks,
        fixed=["tollgate_id", *MEASURES],
        previous=F.col("last_volume"),
        same_slot=[
            volume_bounds.scale(F.col("by_slot")[minute_of_day(start)])
            for start in window_starts
        ],
    )
    return predictions.select(
        "model_name",
        *SERIES,
        "step",
        add_minutes("last_start", F.col("step") * WINDOW_MINUTES).alias("window_start"),
        volume_bounds.unscale("prediction").alias("forecast"),
    )


def forecast_next_windows(
    counts: DataFrame,
    weather: DataFrame,
    bounds: Bounds,
    networks: Sequence[Network],
    steps: int = STEPS_AHEAD,
) -> DataFrame:
    """Forecast the next windows of every series, holding its area's latest weather constant."""
    latest_weather = get_latest_observations(
        filter_complete_observations(clean_weather(weather))
    )
    series_state = get_latest_series_state(
        last_per_slot(filter_complete_counts(counts))
    )
    with_weather = join_lookup(
        series_state, latest_weather.select("area_id", *MEASURES), ["area_id"]
    )
    return forecast_from_series_state(with_weather, bounds, networks, steps)


def errors_by_step(forecasts: DataFrame, actual_counts: DataFrame) -> DataFrame:
    """Compute unscaled error metrics for ``forecast_next_windows``, per network and forecast step.

    Duplicate counts for a window are deduplicated by keeping the highest ``count_id``.
    """
    by_window = filter_complete_counts(actual_counts).groupBy(*WINDOW_KEYS)
    latest_counts = by_window.agg(F.max_by("volume", "count_id").alias("volume"))
    by_step = forecasts.join(latest_counts, list(WINDOW_KEYS)).groupBy(
        "model_name", "step"
    )
    return by_step.agg(*error_metrics("volume", "forecast"))


def naive_forecast_errors(history: DataFrame, test_counts: DataFrame) -> DataFrame:
    """Compute unscaled error metrics for three naive baselines on a test period.

    The baselines predict the previous window's count, the previous count in the same slot, and
    the slot's historical mean. A useful model should outperform all three.
    """
    slot = minute_of_day("window_start").alias("slot")
    slot_means = (
        filter_complete_counts(history)
        .groupBy(*SERIES, slot)
        .agg(F.avg("volume").alias("slot_mean"))
    )
    lagged = with_lags(filter_complete_counts(test_counts)).select(
        *SERIES,
        slot,
        "volume",
        F.expr("double(volume_prev_window) AS prev_window"),
        F.expr("double(volume_prev_slot) AS prev_slot"),
    )
    methods = ["prev_window", "prev_slot", "slot_mean"]
    baselines = join_lookup(lagged, slot_means, [*SERIES, "slot"], "left")
    forecasts = baselines.unpivot("volume", methods, "method", "forecast")
    by_method = group_by_with_empty_groups(forecasts, "method", methods)
    return by_method.agg(*error_metrics("volume", "forecast")).drop("n_zero")

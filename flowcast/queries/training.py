"""Queries that fit, tune and compare models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.models.network import Network
from flowcast.models.store import filter_valid_networks
from flowcast.plans import fitting, local_models, retraining, selection, training
from flowcast.plans.count_files import aggregate_passage_lines
from flowcast.plans.features import build_features
from flowcast.plans.passage_forecasts import forecast_from_passage_counts
from flowcast.queries import inputs, resolve_output_path
from flowcast.sources.tables import load_table, load_tables, create_small_dataframe
from flowcast.sources.workspace import materialize

# The saved network used to warm-start per-series fine-tuning.
TUNING_BASE_MODEL = "tanh_2x3"

FIRST_TEST_DATE = "2025-03-30"


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feature_rows")


def _load_tuning_base_model(spark: SparkSession, data_dir: str) -> Network | None:
    base_model_df = load_table(spark, data_dir, "networks").where(
        F.col("model_name") == TUNING_BASE_MODEL
    )
    return next(iter(filter_valid_networks(base_model_df)), None)


def _fit_area_models(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    counts, weather = inputs.load_training_period(spark, data_dir)
    return local_models.fit_per_area(
        counts, weather, resolve_output_path(spark, output)
    )


def train_and_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the default network on the feature matrices; return training and validation errors."""
    lines = load_table(spark, data_dir, "feature_lines")
    return training.train_on_matrix_lines(lines, resolve_output_path(spark, output))


def train_and_test_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train from raw counts and weather, and return training, validation and test errors."""
    lines = load_tables(spark, data_dir, "volume_lines", "weather_lines")
    return training.train_and_test_on_lines(*lines, resolve_output_path(spark, output))


def passages_to_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train from raw passages and weather, and return training and validation errors."""
    passages, weather = load_tables(spark, data_dir, "passage_lines", "weather_lines")
    return training.train_on_passage_counts(
        aggregate_passage_lines(passages), weather, resolve_output_path(spark, output)
    )


def passages_to_test_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_test_date: str = FIRST_TEST_DATE,
) -> DataFrame:
    """Fit a network on raw passages before ``first_test_date`` and forecast all windows."""
    passages, weather = load_tables(spark, data_dir, "passage_lines", "weather_lines")
    output_path = resolve_output_path(spark, output)
    return forecast_from_passage_counts(
        aggregate_passage_lines(passages), weather, output_path, first_test_date
    )


def fit_mlp(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit the 10-3-3-1 logistic network to convergence and return its weights."""
    return fitting.fit_network(
        _examples(spark, data_dir), resolve_output_path(spark, output)
    )


def fit_mlp_full_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the saved networks' weights after ten more epochs of full-batch gradient descent."""
    examples = _examples(spark, data_dir)
    networks = inputs.load_saved_networks(spark, data_dir)
    return fitting.train_gradient_descent(
        examples, networks, resolve_output_path(spark, output)
    )


def train_until_tolerance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the saved networks until they reach the tolerance and return their learning curves."""
    examples = _examples(spark, data_dir)
    networks = inputs.load_saved_networks(spark, data_dir)
    return fitting.train_until_tolerance(
        examples, networks, resolve_output_path(spark, output)
    )


def fit_deep_tanh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a new network with 16 hidden tanh layers and return its vehicle count forecasts."""
    output_path = resolve_output_path(spark, output)
    return fitting.fit_deep_tanh(
        *inputs.build_train_test_inputs(spark, data_dir), output_path
    )


def network_vs_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast every window with a converged network, regression and a persistence baseline."""
    output_path = resolve_output_path(spark, output)
    return selection.network_vs_regression(
        *inputs.build_train_test_inputs(spark, data_dir), output_path
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain each saved network with the test period and check if it improves on the last day."""
    networks = inputs.load_saved_networks(spark, data_dir)
    output_path = resolve_output_path(spark, output)
    return retraining.retrain_and_promote(
        *inputs.build_train_test_inputs(spark, data_dir), networks, output_path
    )


def fit_per_area(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one network per area and return its training and validation errors."""
    return _fit_area_models(spark, data_dir, output).select(
        "area_id",
        "n_train",
        "n_validation",
        "epochs",
        "train_half_mse",
        "validation_half_mse",
    )


def score_per_area(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each area's test errors using its own network and scaling bounds."""
    models = _fit_area_models(spark, data_dir, output)
    return local_models.score_per_area(
        *inputs.load_test_period(spark, data_dir), models
    )


def _compute_tuning_gain(
    spark: SparkSession, data_dir: str, output: str | None, on_test_period: bool
) -> DataFrame:
    base_model = _load_tuning_base_model(spark, data_dir)
    if base_model is None:
        return create_small_dataframe(spark, [], local_models.TUNING_GAIN_SCHEMA)
    train_df, bounds = inputs.build_training_features(spark, data_dir)
    examples = materialize(train_df)
    tuned_models = local_models.tune_per_series(
        examples, base_model, resolve_output_path(spark, output)
    )
    if on_test_period:
        examples = build_features(
            *inputs.load_test_period(spark, data_dir), bounds
        ).rows
    return local_models.evaluate_tuning_gain(examples, base_model, tuned_models)


def tune_per_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each series' training error before and after fine-tuning a saved network on it."""
    return _compute_tuning_gain(spark, data_dir, output, on_test_period=False)


def score_tuned_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each series' test error under the base network and its fine-tuned network."""
    return _compute_tuning_gain(spark, data_dir, output, on_test_period=True)


def fit_linear_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the linear regression baseline and return its fitted values."""
    output_path = resolve_output_path(spark, output)
    return selection.fit_linear_baseline(_examples(spark, data_dir), output_path)


def compare_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank six networks and the linear regression by validation error."""
    output_path = resolve_output_path(spark, output)
    return selection.compare_models(_examples(spark, data_dir), output_path)


def weather_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model's error with and without the weather and lag features."""
    return selection.weather_ablation(_examples(spark, data_dir))


def daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model on each day, fitting on an expanding window of all prior days."""
    return selection.daily_backtest(
        inputs.build_training_features(spark, data_dir).rows
    )

"""Queries that run inference with the saved networks and evaluate their errors."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.models import diagnostics
from flowcast.models.scoring import predict_all
from flowcast.operators.errors import error_metrics
from flowcast.plans import forecasts
from flowcast.plans.features import scaled_features
from flowcast.plans.fitting import filter_complete_examples
from flowcast.queries import inputs, resolve_output_path
from flowcast.schemas import LABEL, LAGS, MEASURES
from flowcast.sources.outputs import publish_table
from flowcast.sources.readers import examples_from_lines
from flowcast.sources.tables import load_table, load_tables


def _test_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    features = inputs.later_features(spark, data_dir)
    return forecasts.forecast_vehicle_counts(
        features, inputs.load_saved_networks(spark, data_dir)
    )


def predict_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved network's prediction for every example."""
    examples = load_table(spark, data_dir, "feature_rows")
    scored = predict_all(examples, inputs.load_saved_networks(spark, data_dir))
    return scored.select("model_name", "example_id", "prediction")


def neuron_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neuron's activation statistics over all examples."""
    examples = load_table(spark, data_dir, "feature_rows")
    return diagnostics.compute_activation_stats(
        examples, inputs.load_saved_networks(spark, data_dir)
    )


def input_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved network's partial dependence on every measure and lag over [0, 1]."""
    examples = load_table(spark, data_dir, "feature_rows")
    networks = inputs.load_saved_networks(spark, data_dir)
    return diagnostics.compute_partial_dependence(
        examples, networks, [*MEASURES, *LAGS]
    )


def mlp_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-batch loss gradient for every weight of each saved network."""
    examples = load_table(spark, data_dir, "feature_rows")
    return diagnostics.error_gradient(
        examples, inputs.load_saved_networks(spark, data_dir)
    )


def model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved network's error metrics per tollgate."""
    examples = filter_complete_examples(load_table(spark, data_dir, "feature_rows"))
    scored = predict_all(examples, inputs.load_saved_networks(spark, data_dir))
    return scored.groupBy("model_name", "tollgate_id").agg(
        *error_metrics(LABEL, "prediction")
    )


def score_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved network on the examples parsed from the feature matrix files."""
    examples = examples_from_lines(load_table(spark, data_dir, "feature_lines"))
    return forecasts.score_examples(
        examples, inputs.load_saved_networks(spark, data_dir)
    )


def score_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved network on the test period."""
    features = inputs.later_features(spark, data_dir)
    return forecasts.score_features(
        features, inputs.load_saved_networks(spark, data_dir)
    )


def forecast_vehicle_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a table of forecast and observed vehicle counts for each test window."""
    return publish_table(
        _test_forecasts(spark, data_dir), resolve_output_path(spark, output)
    )


def forecast_errors_by_series_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and error metrics of the test forecasts per series and hour of day."""
    return forecasts.errors_by_series_hour(_test_forecasts(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test forecast with the range in which the training period's errors would put it."""
    training_features, test_examples = inputs.build_train_test_inputs(spark, data_dir)
    networks = inputs.load_saved_networks(spark, data_dir)
    return forecasts.with_prediction_intervals(
        forecasts.forecast_vehicle_counts(
            scaled_features(test_examples, training_features.bounds), networks
        ),
        forecasts.forecast_vehicle_counts(training_features, networks),
    )


def forecast_rush_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test windows in which heavy traffic was forecast or observed."""
    history = load_table(spark, data_dir, "volumes")
    return forecasts.build_rush_alerts(_test_forecasts(spark, data_dir), history)


def forecast_next_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series two hours ahead, recursively using each prediction as the next lag."""
    counts, weather = inputs.load_training_period(spark, data_dir)
    bounds = inputs.fit_training_bounds(spark, data_dir)
    networks = inputs.load_saved_networks(spark, data_dir)
    return forecasts.forecast_next_windows(counts, weather, bounds, networks)


def forecast_errors_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two-hour forecast against the test counts at each step of the horizon."""
    test_counts = load_table(spark, data_dir, "test_volumes")
    return forecasts.errors_by_step(forecast_next_hours(spark, data_dir), test_counts)


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test errors of three naive baselines that any model should outperform."""
    return forecasts.naive_forecast_errors(
        *load_tables(spark, data_dir, "volumes", "test_volumes")
    )

"""Shared helpers that load and prepare query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.models.network import Network
from flowcast.models.store import filter_valid_networks
from flowcast.operators.scaling import Bounds
from flowcast.plans import features
from flowcast.session import run_concurrently
from flowcast.sources.tables import load_table, load_tables


def load_training_period(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the counts and weather for the training period."""
    return load_tables(spark, data_dir, "volumes", "weather")


def load_test_period(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the counts and weather for the test period."""
    return load_tables(spark, data_dir, "test_volumes", "test_weather")


def load_saved_networks(spark: SparkSession, data_dir: str) -> list[Network]:
    return filter_valid_networks(load_table(spark, data_dir, "networks"))


def fit_training_bounds(spark: SparkSession, data_dir: str) -> Bounds:
    return features.pair_bounds(*load_training_period(spark, data_dir))


def build_training_features(spark: SparkSession, data_dir: str) -> features.FeatureSet:
    return features.build_features(*load_training_period(spark, data_dir))


def build_test_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unscaled examples for the test period."""
    return features.unscaled_examples(*load_test_period(spark, data_dir))


def later_features(spark: SparkSession, data_dir: str) -> features.FeatureSet:
    """Build the test examples and scale them with the training bounds."""
    examples, bounds = run_concurrently(
        spark,
        lambda: build_test_examples(spark, data_dir),
        lambda: fit_training_bounds(spark, data_dir),
    )
    return features.scaled_features(examples, bounds)


def build_train_test_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[features.FeatureSet, DataFrame]:
    """Build the training features and the unscaled test examples concurrently."""
    training_features, test_examples = run_concurrently(
        spark,
        lambda: build_training_features(spark, data_dir),
        lambda: build_test_examples(spark, data_dir),
    )
    return training_features, test_examples

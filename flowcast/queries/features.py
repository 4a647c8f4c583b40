"""Queries for feature scaling, feature building, dataset splits and feature statistics."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.operators import scaling, split
from flowcast.operators.counting import count_by_window
from flowcast.operators.moments import compute_correlations
from flowcast.plans import features, quality
from flowcast.plans.features import FEATURE_COLUMNS, PAIR_KEYS
from flowcast.queries import inputs, resolve_output_path
from flowcast.schemas import EXAMPLE_COLUMNS, SCALED_COLUMNS
from flowcast.sources.outputs import publish_table
from flowcast.sources.tables import load_table, load_tables
from flowcast.sources.workspace import materialize


def minmax_bounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The training period's bounds of volume and the seven measures, as saved for later use."""
    bounds_df = inputs.fit_training_bounds(spark, data_dir).to_table(spark)
    return publish_table(bounds_df, resolve_output_path(spark, output))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale volume and the seven weather measures of the joined training rows to [0, 1]."""
    joined = features.join_counts_with_weather(
        *inputs.load_training_period(spark, data_dir)
    )
    scaled = scaling.minmax_scale(joined, inputs.fit_training_bounds(spark, data_dir))
    return scaled.select(*PAIR_KEYS, *SCALED_COLUMNS)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten inputs and a label per window of the training period, with lags inside each series."""
    return inputs.build_training_features(spark, data_dir).rows.select(*FEATURE_COLUMNS)


def build_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test period's examples, scaled with the training bounds."""
    return inputs.later_features(spark, data_dir).rows.select(*FEATURE_COLUMNS)


def passages_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples directly from individual passages and weather observations."""
    passages, weather = load_tables(spark, data_dir, "passages", "weather")
    examples = features.build_features(
        materialize(count_by_window(passages)), weather
    ).rows
    return examples.select(*FEATURE_COLUMNS).drop("count_id")


def range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the test period's values fall outside the training bounds."""
    counts, weather = inputs.load_test_period(spark, data_dir)
    return quality.range_drift(
        counts, weather, inputs.fit_training_bounds(spark, data_dir)
    )


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples randomly, assigning exactly 80 percent to training."""
    ids = load_table(spark, data_dir, "feature_rows").select("example_id")
    return split.split_exact(ids, ids.columns)


def split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples roughly 80/20, keeping assignments stable as new examples are added."""
    ids = load_table(spark, data_dir, "feature_rows").select("example_id")
    return split.split_approx(ids, ids.columns)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return compute_correlations(
        load_table(spark, data_dir, "feature_rows"), EXAMPLE_COLUMNS
    )

"""End-to-end jobs that train and validate the default network from raw input files.

The default network has two hidden layers of three logistic neurons. It trains on a random 80
percent of the examples until half its mean squared error is at most 0.1. Each job forwards its
keyword arguments to ``NetworkRegressor``, for example to change the architecture or train longer.

Each job saves the ``networks`` table, the ``held_out`` example keys and the ``errors``. A run's
outputs are published atomically.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.models.estimator import NetworkModel, NetworkRegressor
from flowcast.models.store import save_networks
from flowcast.operators.errors import error_metrics, group_by_with_empty_groups
from flowcast.operators.scaling import Bounds
from flowcast.operators.split import TEST, TRAIN, VALIDATION, split_exact
from flowcast.plans import count_files, preparation
from flowcast.plans.features import (
    PAIR_KEYS,
    VEHICLES,
    build_features,
    scaled_features,
    unscaled_examples,
)
from flowcast.schemas import LABEL, WINDOW_KEYS
from flowcast.session import run_concurrently
from flowcast.sources import readers, writers
from flowcast.sources.lines import read_lines
from flowcast.sources.outputs import publish
from flowcast.sources.workspace import (
    cached,
    materialize,
    read_parquet_with_schema,
    write_table,
)

# Counts aggregated from passages have one row per window, so they have no count_id.
PASSAGE_EXAMPLE_KEYS = (*WINDOW_KEYS, "obs_id")


class HoldoutResult(NamedTuple):
    """Examples with a ``split`` column, and the model fitted on the training set."""

    examples: DataFrame
    model: NetworkModel


def create_holdout_split(
    examples: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Split the examples at an exact ratio and save the validation keys as ``held_out``."""
    split_df = split_exact(examples, keys)
    split_df.where(F.col("split") == VALIDATION).select(*keys).write.parquet(
        f"{folder}/held_out"
    )
    return split_df


def fit_with_holdout(
    examples: DataFrame, keys: Sequence[str], folder: str, **params: Any
) -> HoldoutResult:
    """Fit a ``NetworkRegressor`` on the training set, and save the network and holdout keys.

    The examples are scanned several times, so materialize or cache them first if they are
    expensive to compute.
    """
    split_df = create_holdout_split(examples, keys, folder)
    model = NetworkRegressor(keyCols=keys, **params).fit(
        split_df.where(F.col("split") == TRAIN)
    )
    save_networks(examples.sparkSession, [model.network], f"{folder}/networks")
    return HoldoutResult(split_df, model)


def with_forecast(
    examples: DataFrame, model: NetworkModel, bounds: Bounds
) -> DataFrame:
    """Add the model's scaled ``prediction`` and the unscaled vehicle count as ``forecast``."""
    return model.transform(examples).withColumn(
        "forecast", bounds[LABEL].unscale("prediction")
    )


def write_errors(
    scored: DataFrame, splits: Sequence[str], epochs: int, folder: str
) -> DataFrame:
    """Write each split's row count and error, plus ``mape`` if there is a ``forecast`` column."""
    unscaled_columns = (VEHICLES, "forecast") if "forecast" in scored.columns else None
    metrics = error_metrics(LABEL, "prediction", unscaled_columns)
    errors = group_by_with_empty_groups(scored, "split", splits).agg(*metrics)
    report = errors.select(
        "split", "n", F.lit(epochs).alias("epochs"), "half_mse", "mape"
    )
    return write_table(
        report if unscaled_columns else report.drop("mape"), f"{folder}/errors"
    )


def _fit_and_validate(
    examples: DataFrame, keys: Sequence[str], folder: str, **params: Any
) -> DataFrame:
    split_df, model = fit_with_holdout(materialize(examples), keys, folder, **params)
    return write_errors(
        model.transform(split_df), [TRAIN, VALIDATION], model.epochs, folder
    )


def train_on_matrix_lines(
    lines: DataFrame, model_folder: str, **params: Any
) -> DataFrame:
    """Run the ``train_and_validate`` job on a DataFrame of raw lines."""
    with publish(lines.sparkSession, model_folder) as run:
        errors = _fit_and_validate(
            readers.examples_from_lines(lines), ["line_id"], run, **params
        )
    return read_parquet_with_schema(errors, f"{model_folder}/errors")


def train_and_validate(
    spark: SparkSession, matrix_folder: str, model_folder: str, **params: Any
) -> DataFrame:
    """Fit the default network on a folder of matrix files and return train and validation errors."""
    return train_on_matrix_lines(
        read_lines(spark, matrix_folder), model_folder, **params
    )


def _write_training_matrix(train_inputs: preparation.ParsedInputs, run: str) -> Bounds:
    examples, bounds = build_features(*train_inputs, scope="global")
    bounds.save(examples.sparkSession, f"{run}/bounds")
    # The holdout split depends on line position, so the row order must be deterministic.
    writers.write_features(examples.orderBy(*PAIR_KEYS), f"{run}/{TRAIN}")
    return bounds


def train_and_test_on_lines(
    volume_lines: DataFrame, weather_lines: DataFrame, output_folder: str, **params: Any
) -> DataFrame:
    """Run the ``train_and_test_from_files`` job on DataFrames of raw lines."""
    spark = volume_lines.sparkSession
    with publish(spark, output_folder) as run:
        parsed_inputs = preparation.ParsedInputs.from_lines(volume_lines, weather_lines)
        bounds, test_examples, _ = run_concurrently(
            spark,
            lambda: _write_training_matrix(parsed_inputs.period(is_test=False), run),
            lambda: unscaled_examples(
                *parsed_inputs.period(is_test=True), scope="global"
            ),
            lambda: preparation.write_weather_profile(parsed_inputs.weather, run),
        )
        train_matrix, _ = run_concurrently(
            spark,
            lambda: writers.read_written_features(
                spark, f"{run}/{TRAIN}", numbered=True
            ),
            lambda: writers.write_features(
                scaled_features(test_examples, bounds).rows, f"{run}/{TEST}"
            ),
        )
        test_matrix = writers.read_written_features(spark, f"{run}/{TEST}")
        with cached(train_matrix):
            split_df, model = fit_with_holdout(train_matrix, ["line_id"], run, **params)
            examples = split_df.drop("line_id").unionByName(
                test_matrix.withColumn("split", F.lit(TEST))
            )
            # Counts are integers, so rounding the unscaled label recovers the exact count.
            examples = examples.withColumn(
                VEHICLES, F.rint(bounds[LABEL].unscale(LABEL))
            )
            scored = with_forecast(examples, model, bounds)
            errors = write_errors(scored, [TRAIN, VALIDATION, TEST], model.epochs, run)
    return read_parquet_with_schema(errors, f"{output_folder}/errors")


def train_and_test_from_files(
    spark: SparkSession,
    train_folder: str,
    test_folder: str,
    output_folder: str,
    **params: Any,
) -> DataFrame:
    """Train a network from raw count and weather files and evaluate it on the test period.

    Both input folders must contain ``counts`` and ``weather``. The test period is scaled with
    the training bounds. Also writes those ``bounds``, the ``train`` and ``test`` matrices, and
    the ``box_stats`` and ``repaired_wind`` weather tables.
    """

    def read_train_and_test_lines(subfolder: str) -> DataFrame:
        train = read_lines(spark, f"{train_folder}/{subfolder}").withColumn(
            "is_test", F.lit(False)
        )
        test = read_lines(spark, f"{test_folder}/{subfolder}").withColumn(
            "is_test", F.lit(True)
        )
        return train.unionByName(test)

    lines = read_train_and_test_lines("counts"), read_train_and_test_lines("weather")
    return train_and_test_on_lines(*lines, output_folder, **params)


def train_on_passage_counts(
    passage_counts: DataFrame,
    weather_lines: DataFrame,
    output_folder: str,
    **params: Any,
) -> DataFrame:
    """Run the ``passages_to_model`` job on ``count_files`` aggregates and raw weather lines."""
    spark = passage_counts.sparkSession
    with publish(spark, output_folder) as run:
        count_files.write_counts(passage_counts, run)
        counts = count_files.read_counts(spark, run).where("NOT is_test")
        weather = preparation.parse_observations(weather_lines.where("NOT is_test"))
        examples, bounds = build_features(counts, weather)
        bounds.save(spark, f"{run}/bounds")
        errors = _fit_and_validate(examples, PASSAGE_EXAMPLE_KEYS, run, **params)
    return read_parquet_with_schema(errors, f"{output_folder}/errors")


def passages_to_model(
    spark: SparkSession,
    passage_folder: str,
    weather_folder: str,
    output_folder: str,
    **params: Any,
) -> DataFrame:
    """Train and validate a network from raw passage and weather files, via intermediate count files.

    Also writes the ``counts``, the ``rejected`` passage lines and the ``bounds``.
    """
    passage_counts = count_files.aggregate_passage_files(spark, passage_folder)
    return train_on_passage_counts(
        passage_counts, read_lines(spark, weather_folder), output_folder, **params
    )

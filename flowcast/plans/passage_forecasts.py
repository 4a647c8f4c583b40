"""End-to-end pipeline from raw passage and weather files to forecasts for a test period."""

from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.models.scoring import predict
from flowcast.models.store import load_networks
from flowcast.operators.scaling import Bounds
from flowcast.operators.split import TEST, TRAIN, VALIDATION
from flowcast.plans import count_files, preparation
from flowcast.plans.features import (
    VEHICLES,
    pair_bounds,
    scaled_features,
    unscaled_examples,
)
from flowcast.plans.training import PASSAGE_EXAMPLE_KEYS, fit_with_holdout, write_errors
from flowcast.schemas import LABEL, LAGS, WINDOW_KEYS
from flowcast.session import run_concurrently
from flowcast.sources import writers
from flowcast.sources.lines import read_lines
from flowcast.sources.outputs import publish
from flowcast.sources.workspace import read_parquet_with_schema, write_table


def _write_matrix(examples: DataFrame, bounds: Bounds, folder: str) -> DataFrame:
    """Write a period's scaled feature matrix and a table of the same examples with their keys."""
    keyed_rows = write_table(scaled_features(examples, bounds).rows, f"{folder}_rows")
    writers.write_features(keyed_rows, folder)
    return keyed_rows


def forecast_from_passage_counts(
    counts: DataFrame,
    weather_lines: DataFrame,
    output_folder: str,
    first_test_date: str,
    **params: Any,
) -> DataFrame:
    """Run the ``passages_to_test_forecasts`` pipeline on passage counts and raw weather lines."""
    spark = counts.sparkSession
    cutoff_date = date.fromisoformat(first_test_date)
    counts = counts.groupBy(*WINDOW_KEYS, "fault").agg(F.sum("volume").alias("volume"))
    with publish(spark, output_folder) as run_folder:
        is_test = F.to_date("window_start") >= cutoff_date
        weather, _ = run_concurrently(
            spark,
            lambda: preparation.parse_observations(weather_lines),
            lambda: count_files.write_counts(
                counts.withColumn("is_test", is_test), run_folder
            ),
        )
        weather = weather.withColumn("is_test", F.col("obs_date") >= cutoff_date)
        inputs = preparation.ParsedInputs(
            count_files.read_counts(spark, run_folder), weather
        )
        bounds, train_rows, test_rows = run_concurrently(
            spark,
            partial(pair_bounds, *inputs.period(is_test=False)),
            partial(unscaled_examples, *inputs.period(is_test=False)),
            partial(unscaled_examples, *inputs.period(is_test=True)),
        )
        train_rows, test_rows, _ = run_concurrently(
            spark,
            partial(_write_matrix, train_rows, bounds, f"{run_folder}/{TRAIN}"),
            partial(_write_matrix, test_rows, bounds, f"{run_folder}/{TEST}"),
            partial(bounds.save, spark, f"{run_folder}/bounds"),
        )

        split_rows, model = fit_with_holdout(
            train_rows, PASSAGE_EXAMPLE_KEYS, run_folder, **params
        )
        [saved_network] = load_networks(spark, f"{run_folder}/networks")
        examples = split_rows.unionByName(test_rows.withColumn("split", F.lit(TEST)))
        scored = predict(examples.where(F.lit(model.epochs > 0)), saved_network)
        scored = scored.withColumn("forecast", bounds[LABEL].unscale("prediction"))
        write_errors(scored, [TRAIN, VALIDATION, TEST], model.epochs, run_folder)
        forecasts = scored.selectExpr(
            *[
                *PASSAGE_EXAMPLE_KEYS,
                "split",
                f"{VEHICLES} AS volume",
                f"{LABEL} AS label",
            ],
            *[*LAGS, "prediction", "forecast", f"{model.epochs} AS epochs"],
        )
        forecasts.write.parquet(f"{run_folder}/forecasts")
    return read_parquet_with_schema(forecasts, f"{output_folder}/forecasts")


def passages_to_test_forecasts(
    spark: SparkSession,
    passage_folder: str,
    weather_folder: str,
    output_folder: str,
    first_test_date: str,
    **params: Any,
) -> DataFrame:
    """Count raw passages, fit the default network on the training period and forecast all splits.

    ``first_test_date`` (``yyyy-MM-dd``) separates the training and test periods, regardless of
    the input folder layout. Both periods are scaled with the training bounds. The output contains
    the ``counts`` by period, the ``rejected`` lines, the ``train`` and ``test`` matrices, the
    ``networks``, ``bounds`` and ``held_out`` keys, the ``forecasts`` and per-split ``errors``.
    The forecasts are empty if there are no training examples.
    """
    counts = count_files.aggregate_passage_files(spark, passage_folder)
    weather_lines = read_lines(spark, weather_folder)
    return forecast_from_passage_counts(
        counts, weather_lines, output_folder, first_test_date, **params
    )

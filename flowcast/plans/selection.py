"""Model selection jobs that compare models with each other and with a linear baseline."""

from itertools import accumulate
from typing import Any

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.models.estimator import NetworkRegressor
from flowcast.models.linear import LinearModel
from flowcast.models.scoring import predict_all
from flowcast.models.store import save_networks
from flowcast.operators.errors import (
    error_metrics,
    compute_errors_by_split,
    group_by_with_empty_groups,
)
from flowcast.operators.moments import compute_moments, compute_moments_by_group
from flowcast.operators.scaling import Bounds
from flowcast.operators.split import TEST, TRAIN
from flowcast.plans.features import PAIR_KEYS, VEHICLES, FeatureSet, scaled_features
from flowcast.plans.fitting import (
    EXAMPLE_KEYS,
    CONVERGENCE_PARAMS,
    filter_complete_examples,
)
from flowcast.plans.training import fit_with_holdout, create_holdout_split
from flowcast.schemas import EXAMPLE_COLUMNS, INPUTS, LABEL, LAGS, MEASURES
from flowcast.sources.outputs import publish
from flowcast.sources.tables import create_small_dataframe
from flowcast.sources.workspace import (
    materialize,
    read_parquet_with_schema,
    write_table,
)

LINEAR = "linear"
CANDIDATE_ACTIVATIONS = ["logistic", "tanh"]
CANDIDATE_LAYERS = [[3] * 2, [8] * 2, [3] * 16]

# The network compared with linear regression. High patience lets training get past plateaus.
CHALLENGER_PARAMS = CONVERGENCE_PARAMS | {
    "activation": "tanh",
    "hidden": [3] * 4,
    "patience": 10,
}
METHODS = ("network", LINEAR, "naive")

INPUT_SETS = {
    "all": INPUTS,
    "no_weather": ("tollgate_id", *LAGS),
    "no_lags": ("tollgate_id", *MEASURES),
    "none": (),
}

# Days of training history required before the first backtest day.
MIN_TRAINING_DAYS = 2


def fit_linear_baseline(examples: DataFrame, model_folder: str) -> DataFrame:
    """Fit and save the least-squares model, and return its prediction for each complete example."""
    model = LinearModel.fit(compute_moments(examples, EXAMPLE_COLUMNS), INPUTS, LABEL)
    with publish(examples.sparkSession, model_folder) as run:
        model.save(examples.sparkSession, f"{run}/{LINEAR}")
    return filter_complete_examples(examples).select(
        *EXAMPLE_KEYS,
        F.col(LABEL).alias("label"),
        model.prediction().alias("prediction"),
    )


def compare_models(examples: DataFrame, model_folder: str, **params: Any) -> DataFrame:
    """Rank six networks and the linear model by their error on a shared validation set.

    All networks share the same passes over the data, and each trains until it converges.
    Writes the ``networks``, the ``linear`` model, the ``held_out`` keys and the ``ranking`` to
    the model folder. In the saved ranking, ``is_best`` flags the top model.
    """
    spark = examples.sparkSession
    regressor = NetworkRegressor(**(CONVERGENCE_PARAMS | params))
    grid = (
        ParamGridBuilder()
        .addGrid(regressor.activation, CANDIDATE_ACTIVATIONS)
        .addGrid(regressor.hidden, CANDIDATE_LAYERS)
        .build()
    )
    with publish(spark, model_folder) as run:
        split_df = create_holdout_split(
            filter_complete_examples(examples), EXAMPLE_KEYS, run
        )
        train_df = split_df.where(F.col("split") == TRAIN)
        networks = [model.network for model in regressor.fit(train_df, grid)]
        linear = LinearModel.fit(
            compute_moments(train_df, EXAMPLE_COLUMNS), INPUTS, LABEL
        )
        save_networks(spark, networks, f"{run}/networks")
        linear.save(spark, f"{run}/{LINEAR}")

        scored = predict_all(split_df, networks).unionByName(
            split_df.withColumns(
                {"model_name": F.lit(LINEAR), "prediction": linear.prediction()}
            )
        )
        model_names = [LINEAR, *(network.name for network in networks)]
        errors = compute_errors_by_split(
            group_by_with_empty_groups(scored, "model_name", model_names),
            LABEL,
            "prediction",
        )
        ranking = write_table(_rank_by_validation_error(errors), f"{run}/ranking")
    return read_parquet_with_schema(ranking, f"{model_folder}/ranking").drop("is_best")


def _rank_by_validation_error(errors: DataFrame) -> DataFrame:
    """Rank a small set of candidates by validation error, breaking ties by name."""
    errors = errors.withColumnRenamed("model_name", "candidate")
    entry = F.struct("validation_half_mse", "candidate", F.struct("*").alias("figures"))
    return (
        errors.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("at", "entry"))
        .selectExpr("entry.figures.*", "at + 1 AS place", "at = 0 AS is_best")
    )


def _errors_by_method(forecasts: DataFrame, bounds: Bounds) -> DataFrame:
    """Compute ``half_mse`` on scaled values and ``mape`` on vehicle counts, per split and method."""
    forecast_columns = [F.col(f"{method}_forecast").alias(method) for method in METHODS]
    unpivoted = forecasts.unpivot(
        ["split", "volume"], forecast_columns, "method", "forecast"
    )
    scale = bounds[LABEL].scale
    scaled = unpivoted.withColumns(
        {"label": scale("volume"), "prediction": scale("forecast")}
    )
    metrics = error_metrics("label", "prediction", unscaled=("volume", "forecast"))
    return scaled.groupBy("split", "method").agg(*metrics)


def network_vs_regression(
    train_features: FeatureSet,
    test_examples: DataFrame,
    model_folder: str,
    **params: Any,
) -> DataFrame:
    """Forecast each window with a converged tanh network, linear regression and a naive baseline.

    The naive baseline predicts the previous window's volume. ``test_examples`` contains the
    unscaled examples of the test period. Writes the ``networks``, the ``linear`` model, the
    ``bounds``, the ``held_out`` keys, the ``forecasts``, their ``errors`` per split and method,
    and the ``learning_curve`` with its stop reason to the model folder. The forecasts are empty
    if there are no training examples.
    """
    spark = test_examples.sparkSession
    bounds = train_features.bounds
    with publish(spark, model_folder) as run:
        train_examples = materialize(train_features.rows)
        split_df, model = fit_with_holdout(
            train_examples, PAIR_KEYS, run, **(CHALLENGER_PARAMS | params)
        )
        train_df = split_df.where(F.col("split") == TRAIN)
        linear = LinearModel.fit(
            compute_moments(train_df, EXAMPLE_COLUMNS), INPUTS, LABEL
        )
        linear.save(spark, f"{run}/{LINEAR}")
        bounds.save(spark, f"{run}/bounds")
        model.learning_curve(spark).write.parquet(f"{run}/learning_curve")

        test_df = scaled_features(test_examples, bounds).rows.withColumn(
            "split", F.lit(TEST)
        )
        examples = split_df.unionByName(test_df).where(F.lit(model.epochs > 0))
        predictions = dict(
            zip(METHODS, ["prediction", linear.prediction(), LAGS[0]], strict=True)
        )
        forecasts = model.transform(examples).select(
            (F.col("split") == TEST).alias("is_test"),
            *[*PAIR_KEYS, "split", F.col(VEHICLES).alias("volume")],
            *(
                bounds[LABEL].unscale(predictions[method]).alias(f"{method}_forecast")
                for method in METHODS
            ),
        )
        forecasts = write_table(forecasts, f"{run}/forecasts")
        _errors_by_method(forecasts, bounds).write.parquet(f"{run}/errors")
    return read_parquet_with_schema(forecasts, f"{model_folder}/forecasts")


def weather_ablation(examples: DataFrame) -> DataFrame:
    """Compare the linear model's error with and without the weather and lag features."""
    moments = compute_moments(examples, EXAMPLE_COLUMNS)
    n = moments.n if moments else 0
    errors = [
        (name, n, LinearModel.fit(moments, inputs, LABEL).half_mse(moments, LABEL))
        for name, inputs in INPUT_SETS.items()
    ]
    return create_small_dataframe(
        examples.sparkSession, errors, "input_set STRING, n BIGINT, half_mse DOUBLE"
    )


def daily_backtest(examples: DataFrame) -> DataFrame:
    """Run an expanding-window backtest, scoring each day with a linear model fit on prior days.

    All fits and errors are derived from per-day moments, so additional fits need no extra
    passes over the data.
    """
    dated = examples.select(*EXAMPLE_COLUMNS, F.to_date("window_start").alias("day"))
    daily_moments = compute_moments_by_group(
        materialize(dated), EXAMPLE_COLUMNS, F.col("day")
    )
    cumulative_moments = list(accumulate(daily_moments.values()))[
        MIN_TRAINING_DAYS - 1 : -1
    ]
    errors = [
        (
            day,
            train_moments.n,
            test_moments.n,
            LinearModel.fit(train_moments, INPUTS, LABEL).half_mse(test_moments, LABEL),
        )
        for train_moments, (day, test_moments) in zip(
            cumulative_moments,
            list(daily_moments.items())[MIN_TRAINING_DAYS:],
            strict=True,
        )
    ]
    schema = "test_date DATE, n_train BIGINT, n_test BIGINT, half_mse DOUBLE"
    return create_small_dataframe(examples.sparkSession, errors, schema)

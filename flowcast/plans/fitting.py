"""Jobs that fit networks to a table of examples or continue training saved networks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.numeric import all_finite
from flowcast.models.estimator import NetworkRegressor
from flowcast.models.network import Network
from flowcast.models.shards import Shards, sharded
from flowcast.models.store import explode_model_weights, save_networks
from flowcast.models.training import TrainingConfig, train
from flowcast.operators.split import SEED, TEST, TRAIN, VALIDATION
from flowcast.plans.features import PAIR_KEYS, VEHICLES, FeatureSet, scaled_features
from flowcast.plans.training import fit_with_holdout, with_forecast, write_errors
from flowcast.schemas import EXAMPLE_COLUMNS, LABEL
from flowcast.sources.journal import CommitLog
from flowcast.sources.outputs import publish
from flowcast.sources.tables import create_small_dataframe
from flowcast.sources.workspace import (
    materialize,
    read_parquet_with_schema,
    write_table,
)

EXAMPLE_KEYS = ("example_id",)

# ``NetworkRegressor`` parameters for training until the loss stops decreasing. The defaults
# stop at a tolerance that even a constant forecast can reach.
CONVERGENCE_PARAMS = {"init": "orthogonal", "solver": "lm", "tol": 0.0, "patience": 5}

DEEP_TANH_PARAMS = {"activation": "tanh", "hidden": [3] * 16}
FULL_BATCH_SCHEDULE = TrainingConfig(solver="gd")


def filter_complete_examples(rows: DataFrame) -> DataFrame:
    """Keep the rows whose ten inputs and label are all finite."""
    return rows.where(all_finite(EXAMPLE_COLUMNS))


@contextmanager
def sharded_examples(
    rows: DataFrame, schedule: TrainingConfig, keys: Sequence[str] = EXAMPLE_KEYS
) -> Iterator[Shards]:
    """Yield the complete examples as shards, cached until the context exits."""
    with sharded(
        filter_complete_examples(rows), EXAMPLE_COLUMNS, keys, SEED, schedule.steps
    ) as shards:
        yield shards


def fit_network(rows: DataFrame, model_folder: str, **params: Any) -> DataFrame:
    """Fit a network to all examples until it converges, save it and return its weights."""
    model = NetworkRegressor(**{**CONVERGENCE_PARAMS, **params}).fit(rows)
    with publish(rows.sparkSession, model_folder) as run_folder:
        saved = save_networks(
            rows.sparkSession, [model.network], f"{run_folder}/networks"
        )
    return explode_model_weights(
        read_parquet_with_schema(saved, f"{model_folder}/networks")
    )


def train_gradient_descent(
    rows: DataFrame, networks: Sequence[Network], model_folder: str, epochs: int = 10
) -> DataFrame:
    """Continue training with full-batch gradient descent, then save and return the weights."""
    schedule = replace(FULL_BATCH_SCHEDULE, tolerance=-1.0, max_epochs=epochs)
    with sharded_examples(rows, schedule) as shards:
        networks = [fit.network for fit in train(shards, networks, schedule)]
    with publish(rows.sparkSession, model_folder) as run_folder:
        saved = save_networks(rows.sparkSession, networks, f"{run_folder}/networks")
    return explode_model_weights(
        read_parquet_with_schema(saved, f"{model_folder}/networks"), "model_name"
    )


def train_until_tolerance(
    rows: DataFrame,
    networks: Sequence[Network],
    model_folder: str,
    schedule: TrainingConfig = FULL_BATCH_SCHEDULE,
) -> DataFrame:
    """Train networks until a stopping criterion is met and return their ``learning_curves``.

    Progress is checkpointed in the model folder, so repeating the call resumes an interrupted run.
    A call with different examples is rejected. The final ``networks`` are saved with the curves.
    """
    spark = rows.sparkSession
    with sharded_examples(rows, schedule) as shards:
        fits = train(
            shards, networks, schedule, CommitLog(spark, f"{model_folder}/_progress")
        )
    curve_points = [
        (fit.network.name, epoch, error, epoch == fit.epochs)
        for fit in fits
        for epoch, error in enumerate(fit.errors)
    ]
    schema = "model_name STRING, epoch INT, half_mse DOUBLE, is_last BOOLEAN"
    with publish(spark, model_folder) as run_folder:
        save_networks(spark, [fit.network for fit in fits], f"{run_folder}/networks")
        curves = write_table(
            create_small_dataframe(spark, curve_points, schema),
            f"{run_folder}/learning_curves",
        )
    return read_parquet_with_schema(curves, f"{model_folder}/learning_curves")


def fit_deep_tanh(
    train_features: FeatureSet, test_examples: DataFrame, model_folder: str
) -> DataFrame:
    """Fit a network with 16 hidden layers of three tanh neurons and forecast each window's count.

    ``test_examples`` must be unscaled. Writes the ``networks``, ``bounds``, ``held_out`` keys,
    ``forecasts`` and per-split ``errors`` to the model folder.
    """
    spark = test_examples.sparkSession
    test_rows = scaled_features(test_examples, train_features.bounds).rows
    with publish(spark, model_folder) as run_folder:
        train_rows = materialize(train_features.rows)
        split_rows, model = fit_with_holdout(
            train_rows, PAIR_KEYS, run_folder, **CONVERGENCE_PARAMS, **DEEP_TANH_PARAMS
        )
        train_features.bounds.save(spark, f"{run_folder}/bounds")
        examples = split_rows.unionByName(test_rows.withColumn("split", F.lit(TEST)))
        scored = with_forecast(examples, model, train_features.bounds)
        output_rows = scored.select(
            *PAIR_KEYS, "split", LABEL, "prediction", VEHICLES, "forecast"
        )
        forecasts = write_table(output_rows, f"{run_folder}/forecasts")
        write_errors(forecasts, [TRAIN, VALIDATION, TEST], model.epochs, run_folder)
    return read_parquet_with_schema(forecasts, f"{model_folder}/forecasts").selectExpr(
        f"split = '{TEST}' AS is_test",
        *PAIR_KEYS,
        "split",
        f"{VEHICLES} AS volume",
        "forecast",
    )

"""Jobs that train one network per area or series and evaluate them on a test period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.numeric import all_present, half_mse
from flowcast.models.network import Network
from flowcast.models.per_group import ROWS_PER_SHARD, GroupTrainer, predict_by_group
from flowcast.models.row_by_row import fine_tune_per_group
from flowcast.models.scoring import predict
from flowcast.models.start_weights import uniform_network
from flowcast.models.training import TrainingConfig
from flowcast.operators.errors import error_metrics
from flowcast.operators.scaling import (
    fit_group_bounds,
    scale_by_group,
    unscale_by_group,
    with_group_bounds,
)
from flowcast.operators.split import SEED
from flowcast.plans import features
from flowcast.schemas import INPUTS, LABEL, SCALED_COLUMNS, SERIES, SERIES_SCHEMA
from flowcast.sources.outputs import publish_table
from flowcast.sources.workspace import materialize

AREA_KEYS = ("area_id",)
INITIAL_AREA_NETWORK = uniform_network("logistic", (len(INPUTS), 3, 3, 1), SEED)
DEFAULT_SCHEDULE = TrainingConfig()

TUNING_GAIN_SCHEMA = (
    f"{SERIES_SCHEMA}, n BIGINT, half_mse_before DOUBLE, half_mse_after DOUBLE"
)


def _build_area_examples(joined: DataFrame, bounds: DataFrame) -> DataFrame:
    examples = with_group_bounds(features.add_lag_features(joined), bounds, AREA_KEYS)
    return features.scale_examples(examples, scale_by_group).where(
        all_present(SCALED_COLUMNS)
    )


def fit_per_area(
    counts: DataFrame,
    weather: DataFrame,
    model_folder: str,
    schedule: TrainingConfig = DEFAULT_SCHEDULE,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Scale, split, fit and validate each area independently, using the default network.

    The saved table has one row per area: its ``weights`` and ``bounds``, the ``epochs`` run, and
    the row count and error of the training and validation splits.
    """
    joined = materialize(features.join_counts_with_weather(counts, weather))
    bounds = materialize(fit_group_bounds(joined, SCALED_COLUMNS, AREA_KEYS))
    examples = materialize(
        _build_area_examples(joined, bounds).select(*features.FEATURE_COLUMNS)
    )
    trainer = GroupTrainer(
        AREA_KEYS, features.PAIR_KEYS, INITIAL_AREA_NETWORK, schedule, rows_per_shard
    )
    models = trainer.fit(examples).withColumn(
        "activation", F.lit(INITIAL_AREA_NETWORK.activation)
    )
    return publish_table(with_group_bounds(models, bounds, AREA_KEYS), model_folder)


def score_per_area(
    counts: DataFrame, weather: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute per-area test error metrics using the weights and bounds from ``fit_per_area``."""
    examples = _build_area_examples(
        materialize(features.join_counts_with_weather(counts, weather)), models
    )
    scored = predict_by_group(examples, models, AREA_KEYS, INITIAL_AREA_NETWORK)
    forecasts = scored.withColumn("forecast", unscale_by_group("prediction", LABEL))
    metrics = error_metrics(
        LABEL, "prediction", unscaled=(features.VEHICLES, "forecast")
    )
    return forecasts.groupBy(*AREA_KEYS).agg(*metrics)


def tune_per_series(
    examples: DataFrame,
    base_network: Network,
    model_folder: str,
    learning_rate: float = DEFAULT_SCHEDULE.learning_rate,
) -> DataFrame:
    """Fine-tune a network on each series in one chronological pass and save the weights."""
    tuned_models = fine_tune_per_group(
        examples, SERIES, features.PAIR_ORDER, base_network, learning_rate
    )
    return publish_table(
        tuned_models.withColumn("activation", F.lit(base_network.activation)),
        model_folder,
    )


def evaluate_tuning_gain(
    examples: DataFrame, base_network: Network, tuned_models: DataFrame
) -> DataFrame:
    """Compare each series' error under the shared base network and under its fine-tuned one."""
    scored = predict(
        predict_by_group(examples, tuned_models, SERIES, base_network),
        base_network,
        name="untuned",
    )
    return scored.groupBy(*SERIES).agg(
        F.expr("count(*) AS n"),
        half_mse(LABEL, "untuned").alias("half_mse_before"),
        half_mse(LABEL, "prediction").alias("half_mse_after"),
    )

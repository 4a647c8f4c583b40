"""Retrain the production networks on a new period of data and promote those that improve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.models.network import Network
from flowcast.models.shards import sharded
from flowcast.models.start_weights import fold_standardization, unfold_standardization
from flowcast.models.store import save_networks
from flowcast.models.training import Fit, TrainingConfig, train
from flowcast.operators.split import SEED
from flowcast.plans.features import PAIR_KEYS, FeatureSet, scaled_features
from flowcast.plans.forecasts import score_examples
from flowcast.schemas import EXAMPLE_COLUMNS
from flowcast.sources.outputs import publish
from flowcast.sources.tables import create_small_dataframe
from flowcast.sources.workspace import (
    materialize,
    read_parquet_with_schema,
    write_table,
)

RETRAINING_SCHEDULE = TrainingConfig(solver="lm", tolerance=0.0, patience=5)

REPORT_SCHEMA = (
    "model_name STRING, n_train BIGINT, n_holdout BIGINT, train_before DOUBLE, "
    "train_after DOUBLE, holdout_before DOUBLE, holdout_after DOUBLE, promoted BOOLEAN"
)


def _continue_training(
    examples: DataFrame, networks: Sequence[Network], config: TrainingConfig
) -> tuple[int, list[Fit]]:
    """Return the example count and warm-started fits. Unimproved networks keep their exact weights."""
    shard_options = {"standardize": True, "opening_steps": config.opening_steps}
    with sharded(
        examples, EXAMPLE_COLUMNS, PAIR_KEYS, SEED, config.steps, **shard_options
    ) as shards:
        input_stats = shards.summary.means[:-1], shards.summary.spreads[:-1]
        fits = train(
            shards,
            [unfold_standardization(original, *input_stats) for original in networks],
            config,
        )

    def finalize_fit(original: Network, fit: Fit) -> Fit:
        error_changed = len(set(fit.errors)) > 1
        return fit._replace(
            network=(
                fold_standardization(fit.network, *input_stats)
                if error_changed
                else original
            )
        )

    return shards.n_rows, list(map(finalize_fit, networks, fits))


def retrain_and_promote(
    train_features: FeatureSet,
    new_examples: DataFrame,
    networks: Sequence[Network],
    model_folder: str,
    config: TrainingConfig = RETRAINING_SCHEDULE,
) -> DataFrame:
    """Retrain on both periods, holding out the latest day, and promote networks that improve on it.

    ``new_examples`` contains the unscaled examples of the new period. Writes ``old_networks``,
    ``new_networks``, the unchanged ``bounds`` and the ``report`` to the model folder. The
    ``networks`` table used for scoring contains the retrained version of each promoted network
    and the original otherwise. If the run fails, the previously published model stays in place.
    """
    spark = new_examples.sparkSession
    with publish(spark, model_folder) as run:
        new_scaled = materialize(
            scaled_features(new_examples, train_features.bounds).rows
        )
        window_date = F.to_date("window_start")
        [(latest_date,)] = new_scaled.agg(F.max(window_date)).collect()
        holdout = new_scaled.where(window_date == F.lit(latest_date))
        examples = materialize(train_features.rows).unionByName(
            new_scaled.where(window_date < F.lit(latest_date))
        )
        n_train, fits = _continue_training(examples, networks, config)
        retrained = [fit.network for fit in fits]
        metrics_before, metrics_after = (
            {
                row.model_name: row
                for row in score_examples(holdout, candidates).collect()
            }
            for candidates in (networks, retrained)
        )

        report_rows, serving_networks = [], []
        for original, fit in zip(networks, fits, strict=True):
            train_errors, baseline = fit.errors or [None], metrics_before[original.name]
            holdout_errors = baseline.half_mse, metrics_after[original.name].half_mse
            is_better = baseline.n > 0 and holdout_errors[1] < holdout_errors[0]
            report_rows.append(
                (
                    original.name,
                    n_train,
                    baseline.n,
                    train_errors[0],
                    train_errors[-1],
                    *holdout_errors,
                    is_better,
                )
            )
            serving_networks.append(fit.network if is_better else original)

        save_networks(spark, networks, f"{run}/old_networks")
        save_networks(spark, retrained, f"{run}/new_networks")
        save_networks(spark, serving_networks, f"{run}/networks")
        train_features.bounds.save(spark, f"{run}/bounds")
        report = write_table(
            create_small_dataframe(spark, report_rows, REPORT_SCHEMA), f"{run}/report"
        )
    return read_parquet_with_schema(report, f"{model_folder}/report")

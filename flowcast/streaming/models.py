"""Streaming model scoring and online training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.numeric import finite, half_squared_error, relative_error
from flowcast.models.network import Network
from flowcast.models.scoring import predict_all
from flowcast.models.store import NETWORKS_SCHEMA, filter_valid_networks
from flowcast.models.training import TrainingConfig, train
from flowcast.plans.fitting import filter_complete_examples, sharded_examples
from flowcast.schemas import LABEL
from flowcast.sources.stored_table import StoredTable, sum_by_keys
from flowcast.sources.tables import create_small_dataframe
from flowcast.streaming.feed_job import MicroBatchJob

# Train for one epoch per micro-batch.
ONLINE_SCHEDULE = TrainingConfig(max_epochs=1)


class LiveScoring(MicroBatchJob):
    """Stores each network's prediction for every example and maintains running error metrics."""

    def __init__(self, spark: SparkSession, folder: str, networks: Sequence[Network]):
        super().__init__(spark, folder)
        self._networks = networks
        predictions_schema = (
            "model_name STRING, example_id BIGINT, prediction DOUBLE, label DOUBLE"
        )
        totals_schema = (
            "model_name STRING, n_scored BIGINT, n_labelled BIGINT, n_relative BIGINT, "
            "sum_half_squared DOUBLE, sum_relative DOUBLE"
        )
        self.predictions = StoredTable(
            spark, f"{folder}/predictions", predictions_schema
        )
        self._totals = StoredTable(spark, f"{folder}/totals", totals_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scored_df = predict_all(stream_df, self._networks)
        return scored_df.select(
            "model_name", "example_id", "prediction", finite(LABEL).alias("label")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.append(batch_df, batch_id)

        relative_error_col = relative_error("label", "prediction")
        totals_df = (
            self.predictions.read_batch(batch_id)
            .groupBy("model_name")
            .agg(
                F.count("*").alias("n_scored"),
                F.count("label").alias("n_labelled"),
                F.count(relative_error_col).alias("n_relative"),
                F.sum(half_squared_error("label", "prediction")).alias(
                    "sum_half_squared"
                ),
                F.sum(relative_error_col).alias("sum_relative"),
            )
        )
        self._totals.merge(totals_df, sum_by_keys("model_name"), batch_id)

    def result(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "model_name",
            "n_scored",
            "n_labelled",
            "try_divide(sum_half_squared, n_labelled) AS half_mse",
            "try_divide(sum_relative, n_relative) AS mape",
        )


class OnlineTraining(MicroBatchJob):
    """Incrementally trains and saves networks on each micro-batch of labelled examples."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        networks: Sequence[Network],
        schedule: TrainingConfig = ONLINE_SCHEDULE,
    ):
        super().__init__(spark, folder)
        self._start, self._schedule = networks, schedule
        metrics_schema = (
            "batch_no INT, n BIGINT, half_mse_before DOUBLE, half_mse_after DOUBLE"
        )
        schema = f"{NETWORKS_SCHEMA}, {metrics_schema}"
        self.history = StoredTable(spark, f"{folder}/history", schema)

    def networks(self) -> Sequence[Network]:
        """Return the most recently saved networks, or the initial ones if none have been saved."""
        history_df = self.history.read()
        [(last_batch_id,)] = history_df.agg(F.max("batch_no")).collect()
        return (
            self._start
            if last_batch_id is None
            else filter_valid_networks(history_df.where(f"batch_no = {last_batch_id}"))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_complete_examples(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.history.has(batch_id):
            return
        with sharded_examples(batch_df, self._schedule) as shards:
            fits = train(shards, self.networks(), self._schedule)
        history_rows = [
            (fit.network.name, fit.network.activation, fit.network.to_lists())
            + (batch_id, shards.n_rows, fit.errors[0], fit.errors[-1])
            for fit in fits
            if fit.errors
        ]
        self.history.append(
            create_small_dataframe(self.spark, history_rows, self.history.schema),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return each network's error on each micro-batch, before and after training on it.

        The error before training is out-of-sample, as the network had not yet seen those examples.
        The error after training is that of the saved weights, even if it increased.
        """
        return self.history.read().drop("activation", "weights")

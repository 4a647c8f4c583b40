"""Network diagnostics: activation statistics, loss gradients and partial dependence.

Each task computes partial aggregates per neuron, weight or grid point, and Spark merges them.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.numeric import all_finite
from flowcast.models.network import Network
from flowcast.models.shards import as_block
from flowcast.operators.lookup import join_lookup
from flowcast.schemas import INPUTS, LABEL
from flowcast.sources.tables import create_small_dataframe


def _build_stats_batch(n: int, **vectors: np.ndarray) -> pa.RecordBatch:
    """Build a task's partial aggregates, with one row per vector index ``at``."""
    size = len(next(iter(vectors.values())))
    return pa.record_batch({"at": np.arange(size), "n": np.full(size, n), **vectors})


def _join_stats_to_labels(
    stats_df: DataFrame, labels: Sequence[tuple], schema: str
) -> DataFrame:
    """Left join the labels to their statistics by index. Statistics are null for empty input."""
    rows = [(idx, *label) for idx, label in enumerate(labels)]
    labels_df = create_small_dataframe(
        stats_df.sparkSession, rows, f"at BIGINT, {schema}"
    )
    return join_lookup(labels_df, stats_df, ["at"], "left", max_rows=len(rows)).drop(
        "at"
    )


def compute_activation_stats(
    df: DataFrame, networks: Sequence[Network], input_cols: Sequence[str] = INPUTS
) -> DataFrame:
    """Compute each neuron's mean, min and max activation. A narrow range indicates saturation."""
    neurons = [
        (network.name, *index) for network in networks for index in network.neurons()
    ]
    size = len(neurons)

    def aggregate_activations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = 0
        total = np.zeros(size)
        low = np.full(size, np.inf)
        high = np.full(size, -np.inf)
        for batch in batches:
            block = as_block(batch.columns)
            start = 0
            for outputs in (
                layer for network in networks for layer in network.outputs(block)
            ):
                layer_slice = slice(start, start + len(outputs))
                total[layer_slice] += outputs.sum(axis=1)
                low[layer_slice] = np.minimum(low[layer_slice], outputs.min(axis=1))
                high[layer_slice] = np.maximum(high[layer_slice], outputs.max(axis=1))
                start = layer_slice.stop
            n += batch.num_rows
        if n:
            yield _build_stats_batch(n, total=total, low=low, high=high)

    partials_df = (
        df.select(*input_cols)
        .where(all_finite(input_cols))
        .mapInArrow(
            aggregate_activations,
            "at BIGINT, n BIGINT, total DOUBLE, low DOUBLE, high DOUBLE",
        )
    )
    stats_df = partials_df.groupBy("at").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(total) / sum(n) AS mean_output"),
        F.expr("min(low) AS min_output"),
        F.expr("max(high) AS max_output"),
    )
    return _join_stats_to_labels(
        stats_df, neurons, "model_name STRING, layer INT, neuron INT"
    ).fillna({"n": 0})


def error_gradient(
    df: DataFrame,
    networks: Sequence[Network],
    input_cols: Sequence[str] = INPUTS,
    label_col: str = LABEL,
) -> DataFrame:
    """Compute the gradient of the half MSE with respect to each weight, or 0 without examples."""
    weights = [
        (network.name, *index, weight)
        for network in networks
        for index, weight in zip(
            network.weight_places(), network.weights.tolist(), strict=True
        )
    ]
    size = len(weights)

    def sum_gradients(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(size)
        for batch in batches:
            block = as_block(batch.columns)
            start = 0
            for network in networks:
                _, gradient = network.backpropagate(block[:-1], block[-1])
                total[start : start + len(gradient)] += gradient
                start += len(gradient)
            n += batch.num_rows
        if n:
            yield _build_stats_batch(n, total=total)

    columns = [*input_cols, label_col]
    partials_df = (
        df.select(*columns)
        .where(all_finite(columns))
        .mapInArrow(sum_gradients, "at BIGINT, n BIGINT, total DOUBLE")
    )
    stats_df = partials_df.groupBy("at").agg(F.expr("sum(total) / sum(n) AS gradient"))
    schema = "model_name STRING, layer INT, neuron INT, input_no INT, weight DOUBLE"
    return _join_stats_to_labels(stats_df, weights, schema).withColumn(
        "gradient", F.zeroifnull("gradient")
    )


def compute_partial_dependence(
    df: DataFrame,
    networks: Sequence[Network],
    varied_cols: Sequence[str],
    n_levels: int = 11,
    input_cols: Sequence[str] = INPUTS,
) -> DataFrame:
    """Compute each network's mean prediction as one input at a time is swept from 0 to 1.

    The input is overwritten in every row, and the other inputs keep their values. ``level_no`` is
    the zero-based index of the evenly spaced levels.
    """
    grid_points = list(product(networks, varied_cols, range(n_levels)))

    def sum_predictions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(len(grid_points))
        for batch in batches:
            original_block = as_block(batch.columns)
            for idx, (network, name, level) in enumerate(grid_points):
                block = original_block.copy()
                block[input_cols.index(name)] = level / (n_levels - 1)
                total[idx] += network.outputs(block)[-1].sum()
            n += batch.num_rows
        if n:
            yield _build_stats_batch(n, total=total)

    # Each row is scored hundreds of times, so the extra parallelism is worth the shuffle.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inputs_df = (
        df.select(*input_cols).where(all_finite(input_cols)).repartition(n_partitions)
    )
    partials = inputs_df.mapInArrow(
        sum_predictions, "at BIGINT, n BIGINT, total DOUBLE"
    ).groupBy("at")
    stats_df = partials.agg(
        F.expr("sum(n) AS n"), F.expr("sum(total) / sum(n) AS mean_prediction")
    )
    labels = [(network.name, name, level) for network, name, level in grid_points]
    schema = "model_name STRING, input_name STRING, level_no INT"
    return _join_stats_to_labels(stats_df, labels, schema).fillna({"n": 0})

"""Score DataFrames with networks. None of these functions trigger a shuffle.

A small network is translated to column expressions and runs in the JVM. The expressions of a deep
network would grow exponentially once the optimizer inlines them, and those of a wide one exceed
the JVM's compilation limits. Such networks, and several networks at once, run in NumPy over Arrow
batches. Only the input columns are sent to Python.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.neural import dense_layer
from flowcast.functions.numeric import all_finite
from flowcast.models.network import Network
from flowcast.models.shards import as_block, as_vector, vectors_as_block
from flowcast.schemas import INPUTS

MAX_EXPRESSION_LAYERS = 4
MAX_EXPRESSION_WEIGHTS = 64


def _to_list_array(block: np.ndarray) -> pa.Array:
    """Convert a block to an Arrow list array, with one list per block column."""
    list_size, n_rows = block.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * list_size
    return pa.ListArray.from_arrays(offsets, block.T.ravel())


def _model_name(networks: Sequence[Network], position: Column) -> Column:
    names = F.lit([network.name for network in networks]).cast("array<string>")
    return F.get(names, position)


def _build_prediction_array(
    networks: Sequence[Network], input_cols: Sequence[str]
) -> Column:
    """Build an array column with one prediction per network."""

    @F.arrow_udf("array<double>")
    def predict_batch(vectors: pa.Array) -> pa.Array:
        block = vectors_as_block(vectors, len(input_cols))
        results = np.empty((len(networks), block.shape[1]))
        for result, network in zip(results, networks, strict=True):
            result[:] = network.predict(block)
        return _to_list_array(results)

    return predict_batch(as_vector(input_cols))


def predict_all(
    df: DataFrame, networks: Sequence[Network], input_cols: Sequence[str] = INPUTS
) -> DataFrame:
    """Score rows with finite inputs once per network, adding ``model_name`` and ``prediction``."""
    exploded = F.posexplode(_build_prediction_array(networks, input_cols)).alias(
        "model_name", "prediction"
    )
    scored_df = df.where(all_finite(input_cols)).select("*", exploded)
    return scored_df.withColumn(
        "model_name", _model_name(networks, F.col("model_name"))
    )


def _predict_in_jvm(
    df: DataFrame,
    layers: Sequence,
    activation: str,
    input_cols: Sequence[str],
    name: str,
) -> DataFrame:
    passthrough_cols = [column for column in df.columns if column != name]
    for layer_idx, neurons in enumerate(layers):
        outputs = dense_layer(input_cols, neurons, activation)
        input_cols = [f"_output_{layer_idx}_{neuron}" for neuron in range(len(neurons))]
        df = df.withColumns(dict(zip(input_cols, outputs, strict=True)))
    return df.select(*passthrough_cols, F.col(input_cols[0]).alias(name))


def predict(
    df: DataFrame,
    network: Network,
    input_cols: Sequence[str] = INPUTS,
    name: str = "prediction",
) -> DataFrame:
    """Add one network's prediction, which is null where an input is missing or not finite."""
    if (
        len(network.layers) > MAX_EXPRESSION_LAYERS
        or len(network.weights) > MAX_EXPRESSION_WEIGHTS
    ):
        scored_df = df.withColumn(
            name, F.get(_build_prediction_array([network], input_cols), 0)
        )
    else:
        scored_df = _predict_in_jvm(
            df, network.to_lists(), network.activation, input_cols, name
        )
    return scored_df.withColumn(name, F.when(all_finite(input_cols), F.col(name)))


def predict_with_row_weights(
    df: DataFrame,
    template: Network,
    weights_col: str,
    input_cols: Sequence[str] = INPUTS,
) -> DataFrame:
    """Add a ``prediction`` using the architecture of ``template`` and each row's flat weights.

    This runs in the JVM, where the rows of a group share their weight array instead of copying it.
    """
    weight_indices = template.with_weights(np.arange(len(template.weights))).to_lists()
    layers = [
        [[f"`{weights_col}`[{idx}]" for idx in neuron] for neuron in layer]
        for layer in weight_indices
    ]
    return _predict_in_jvm(df, layers, template.activation, input_cols, "prediction")


def predict_multi_step(
    df: DataFrame,
    networks: Sequence[Network],
    fixed: Sequence[str],
    previous: Column,
    same_slot: Sequence[Column],
) -> DataFrame:
    """Forecast several steps recursively, feeding each prediction back in as the previous value.

    A network's inputs are the ``fixed`` columns, the previous value and the step's entry of
    ``same_slot``, which falls back to the previous value when null. Returns one row per input
    row, network and ``step``, which starts at 1.
    """
    n_steps, n_fixed = len(same_slot), len(fixed)

    @F.arrow_udf("array<double>")
    def forecast_batch(*columns: pa.Array) -> pa.Array:
        fixed_inputs, (initial_value,), slot_values = np.split(
            as_block(columns), [n_fixed, n_fixed + 1]
        )
        results = np.empty((len(networks), n_steps, len(initial_value)))
        for forecast, network in zip(results, networks, strict=True):
            prev_value = initial_value
            for step, slot_value in enumerate(slot_values):
                block = np.vstack(
                    [
                        fixed_inputs,
                        prev_value,
                        np.where(np.isnan(slot_value), prev_value, slot_value),
                    ]
                )
                prev_value = forecast[step] = network.predict(block)
        return _to_list_array(
            results.reshape(len(networks) * n_steps, len(initial_value))
        )

    exploded = F.posexplode(forecast_batch(*fixed, previous, *same_slot)).alias(
        "_at", "prediction"
    )
    id_cols = {
        "model_name": _model_name(networks, F.expr(f"int(_at DIV {n_steps})")),
        "step": F.expr(f"_at % {n_steps} + 1"),
    }
    return df.select("*", exploded).withColumns(id_cols).drop("_at")

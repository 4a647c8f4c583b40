"""Fine-tune a network for each group with online SGD, updating after every row.

Training within a group is inherently sequential, as each update depends on the previous one, so
the work is parallelized across groups. Groups are ranked by size, and adjacent groups are batched
into a *stack*. A task streams the rows of one stack in order and updates its networks together,
so it keeps the weights in memory but never all of a group's rows.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter, mul, sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.models.network import ACTIVATIONS, Network
from flowcast.models.per_group import nest_weights
from flowcast.models.shards import as_block
from flowcast.operators.lookup import join_lookup
from flowcast.operators.ordered import OrderedRows
from flowcast.schemas import EXAMPLE_COLUMNS
from flowcast.sources.workspace import materialize, new_scratch_path, write_table

# Larger groups are processed in several passes, with their weights checkpointed after each. This
# bounds the work per task and the progress lost when an executor fails.
ROWS_PER_PASS = 2_000_000

# Below this stack size, NumPy's per-call overhead makes plain Python arithmetic faster.
MIN_STACK = 8
# Maximum groups per stack. A stack has fewer if their rows would exceed ROWS_PER_PASS.
GROUPS_PER_STACK = 64

# Placeholder for rows without weights. Spark converts null arrays to Arrow far more slowly.
_EMPTY_WEIGHTS_SQL = "CAST(array() AS ARRAY<DOUBLE>)"


def _run_sgd_single_group(
    network: Network, examples: np.ndarray, learning_rate: float
) -> list[float]:
    """Run online SGD on one group and return its flat weights. The hot path for very large groups.

    A row's ``activations`` are a constant 1 for the bias, its inputs and every neuron's output.
    Each neuron's activation and weight indices are precomputed, which leaves only a few flat list
    operations per row.
    """
    _, activate, derivative = ACTIVATIONS[network.activation]
    offsets = np.cumsum([1, *network.sizes]).tolist()
    weight_indices = network.with_weights(np.arange(len(network.weights))).to_lists()
    forward_plan, backward_plan = [], []
    for layer, neuron in network.neurons():
        incoming = weight_indices[layer][neuron]
        forward_plan.append(
            (
                incoming[0],
                slice(incoming[1], incoming[-1] + 1),
                slice(*offsets[layer : layer + 2]),
            )
        )
        if layer + 1 < len(weight_indices):
            next_layer = weight_indices[layer + 1]
            outgoing = slice(
                next_layer[0][neuron + 1], next_layer[-1][-1] + 1, len(next_layer[0])
            )
            next_neurons = slice(*offsets[layer + 2 : layer + 4])
            backward_plan.insert(
                0, (offsets[layer + 1] + neuron, outgoing, next_neurons)
            )
    connections = [
        (offsets[layer + 1] + neuron, input_no and offsets[layer] + input_no - 1)
        for layer, neuron, input_no in network.weight_places()
    ]
    gather_neurons, gather_inputs = (
        itemgetter(*indices) for indices in zip(*connections, strict=True)
    )

    weights = network.weights.tolist()
    deltas = [0.0] * offsets[-1]
    dot = math.sumprod
    for activations in np.insert(examples, 0, 1.0, axis=1).tolist():
        label = activations.pop()
        for bias_idx, incoming, input_slice in forward_plan:
            activations.append(
                activate(
                    weights[bias_idx] + dot(weights[incoming], activations[input_slice])
                )
            )
        deltas[-1] = (
            learning_rate * (activations[-1] - label) * derivative(activations[-1])
        )
        for idx, outgoing, next_neurons in backward_plan:
            deltas[idx] = derivative(activations[idx]) * dot(
                weights[outgoing], deltas[next_neurons]
            )
        weights = list(
            map(
                sub,
                weights,
                map(mul, gather_neurons(deltas), gather_inputs(activations)),
            )
        )
    return weights


def _run_sgd_vectorized(
    template: Network,
    weights: np.ndarray,
    group_ids: np.ndarray,
    examples: np.ndarray,
    learning_rate: float,
) -> None:
    """Update each group's row of ``weights`` in place by running SGD on its examples in order.

    Updates are vectorized across groups: every group's first example, then every group's second,
    and so on. Once fewer than ``MIN_STACK`` groups remain, each is finished separately.
    """
    sort_order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[sort_order]
    examples = examples[sort_order]
    positions = np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
    n_vectorized_steps = np.count_nonzero(np.bincount(positions) >= MIN_STACK)
    for step in range(n_vectorized_steps):
        rows = np.flatnonzero(positions == step)
        stack = template.with_weights(weights[group_ids[rows]])
        blocks = examples[rows, :, None]
        _, gradient = stack.backpropagate(blocks[:, :-1], blocks[:, -1])
        weights[group_ids[rows]] = stack.weights - learning_rate * gradient

    is_remaining = positions >= n_vectorized_steps
    for group_id in np.unique(group_ids[is_remaining]):
        remaining = examples[is_remaining & (group_ids == group_id)]
        weights[group_id] = _run_sgd_single_group(
            template.with_weights(weights[group_id]), remaining, learning_rate
        )


def _run_training_pass(
    df: DataFrame,
    n_stacks: int,
    order_cols: Sequence[str],
    initial_network: Network,
    learning_rate: float,
) -> DataFrame:
    """Train on ``df`` and return each ``_group`` with its ``_stack`` and updated ``flat`` weights.

    A checkpoint row holds ``flat`` weights instead of an example and sets its group's initial
    weights. Its ``order_cols`` are null, so it sorts first.
    """
    columns = list(EXAMPLE_COLUMNS)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.full((2, GROUPS_PER_STACK), -1)
        weights = np.tile(initial_network.weights, (GROUPS_PER_STACK, 1))
        for batch in batches:
            local_ids = batch["_group"].to_numpy() % GROUPS_PER_STACK
            keys[:, local_ids] = batch["_group"], batch["_stack"]
            is_checkpoint = batch["flat"].value_lengths().to_numpy() > 0
            checkpoint_weights = batch["flat"].flatten().to_numpy()
            weights[local_ids[is_checkpoint]] = checkpoint_weights.reshape(
                -1, len(initial_network.weights)
            )
            examples = as_block(batch.select(columns).columns).T
            _run_sgd_vectorized(
                initial_network,
                weights,
                local_ids[~is_checkpoint],
                examples[~is_checkpoint],
                learning_rate,
            )
        result = pa.record_batch([*keys, list(weights)], ["_group", "_stack", "flat"])
        yield result.filter(keys[0] >= 0)

    partitioned_df = df.repartitionById(
        n_stacks, F.col("_stack").cast("int")
    ).sortWithinPartitions(*order_cols)
    schema = "_group BIGINT, _stack BIGINT, flat ARRAY<DOUBLE>"
    return partitioned_df.select("_group", "_stack", "flat", *columns).mapInArrow(
        train_partition, schema
    )


def _assign_group_stacks(examples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``_size``, its rank by size as ``_group``, and its ``_stack``."""
    sizes_df = materialize(
        examples.groupBy(*group_cols).agg(F.expr("count(*) AS _size"))
    )
    clamped_size = F.expr(
        f"least(greatest(_size, {ROWS_PER_PASS // GROUPS_PER_STACK}), {ROWS_PER_PASS})"
    )
    ranked = OrderedRows.of(sizes_df, [], ["_size", *group_cols]).number(
        "_group", "_groups"
    )
    cumulative_df = ranked.running_total(clamped_size, "_before", "_load").rows()
    stack_id = F.expr(f"_before DIV {ROWS_PER_PASS} AS _stack")
    return materialize(cumulative_df.select(*group_cols, "_size", "_group", stack_id))


def fine_tune_per_group(
    examples: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    initial_network: Network,
    learning_rate: float,
    rows_per_pass: int = ROWS_PER_PASS,
) -> DataFrame:
    """Fine-tune ``initial_network`` per group for one ordered epoch and return nested ``weights``."""
    spark = examples.sparkSession
    stacks_df = _assign_group_stacks(examples, group_cols)
    agg_exprs = "count(*)", "nvl(max(_size), 0)", "nvl(max(_stack), 0) + 1"
    [(n_groups, max_group_size, n_stacks)] = stacks_df.selectExpr(*agg_exprs).collect()
    examples = join_lookup(
        examples, stacks_df.drop("_size"), group_cols, max_rows=n_groups
    )
    examples = examples.withColumn("flat", F.expr(_EMPTY_WEIGHTS_SQL))

    if max_group_size <= rows_per_pass:
        weights_df = _run_training_pass(
            examples, n_stacks, order_cols, initial_network, learning_rate
        )
    else:
        scratch_dir = new_scratch_path(spark, "legs")
        weights_df = None
        numbered_df = (
            OrderedRows.of(examples, ["_group"], order_cols)
            .number("_position", "_size")
            .rows()
        )
        passes_df = numbered_df.withColumn(
            "leg", F.expr(f"_position DIV {rows_per_pass}")
        )
        passes_df.write.partitionBy("leg").parquet(f"{scratch_dir}/examples")
        for pass_idx in range(math.ceil(max_group_size / rows_per_pass)):
            pass_df = spark.read.schema(examples.schema).parquet(
                f"{scratch_dir}/examples/leg={pass_idx}"
            )
            if weights_df is not None:
                pass_df = pass_df.unionByName(weights_df, allowMissingColumns=True)
            weights_df = write_table(
                _run_training_pass(
                    pass_df, n_stacks, order_cols, initial_network, learning_rate
                ),
                f"{scratch_dir}/{pass_idx}",
            )

    nested_weights = nest_weights(initial_network, lambda idx: f"flat[{idx}]").alias(
        "weights"
    )
    return join_lookup(weights_df, stacks_df, ["_group"], max_rows=n_groups).select(
        *group_cols, nested_weights
    )

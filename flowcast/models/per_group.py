"""Train and apply a separate network for each group, such as each area.

The number of groups grows with the data, so their weights are kept in tables and joined to the
examples. A group that is too large for one task gets exactly the same updates, but with each
step's gradient summed across tasks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowcast.models.network import Network
from flowcast.models.scoring import predict_with_row_weights
from flowcast.models.shards import (
    Block,
    as_block,
    assign_step,
    pack_block,
    split_by_step_id,
    unpack_blocks,
)
from flowcast.models.solvers import run_minibatch_epoch
from flowcast.models.training import TrainingConfig
from flowcast.operators.errors import compute_errors_by_split
from flowcast.operators.lookup import join_lookup
from flowcast.operators.split import (
    SEED,
    TRAIN,
    seeded_key_hash,
    split_exact_by_group,
    training_size,
)
from flowcast.schemas import EXAMPLE_COLUMNS, INPUTS, LABEL, WEIGHTS_TYPE
from flowcast.sources.workspace import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_table,
)

ROWS_PER_SHARD = 1_000_000

FIT_SCHEMA = (
    "n_train BIGINT, n_validation BIGINT, train_half_mse DOUBLE, validation_half_mse DOUBLE, "
    f"epochs INT, weights {WEIGHTS_TYPE}"
)

_PACKED_SCHEMA = "numbers BINARY"


def nest_weights(template: Network, weight_sql: Callable[[int], str]) -> Column:
    """Nest the weights by layer and neuron, given the SQL expression for each flat index."""
    indices = count()

    def array_sql(items: Iterable[str]) -> str:
        return f"array({', '.join(items)})"

    return F.expr(
        array_sql(
            array_sql(
                array_sql(weight_sql(next(indices)) for _ in range(fan_in + 1))
                for _ in range(width)
            )
            for fan_in, width in pairwise(template.sizes)
        )
    )


def predict_by_group(
    df: DataFrame, models_df: DataFrame, group_cols: Sequence[str], template: Network
) -> DataFrame:
    """Add a ``prediction`` from each row's group model. Rows without a model are dropped.

    ``models_df`` is a materialized table of nested ``weights`` per group, all with the
    architecture of ``template``.
    """
    weights_df = models_df.select(
        *group_cols, F.expr("flatten(flatten(weights)) AS _flat")
    )
    joined_df = join_lookup(
        df, weights_df, group_cols, "inner", models_df.count(), template.weights.nbytes
    )
    return predict_with_row_weights(joined_df, template, "_flat").drop("_flat")


def _build_blocks(examples: pa.Table) -> list[Block]:
    sorted_examples = examples.sort_by("step")
    values = as_block(sorted_examples.select(list(EXAMPLE_COLUMNS)).columns)
    return list(split_by_step_id(sorted_examples["step"].to_numpy(), values))


def _half_mse(network: Network, block: np.ndarray) -> float | None:
    return network.loss(block[:-1], block[-1]) / block.shape[1] if block.size else None


def _apply_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    schema: str,
    func: Callable[[pa.Table], Iterable[dict]],
) -> DataFrame:
    """Apply ``func`` to each group and return its output rows with the group keys prepended."""
    key_cols = list(group_cols)
    output_schema = StructType(
        [*df.select(*key_cols).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(group: pa.Table) -> pa.Table:
        [key] = group.select(key_cols).slice(0, 1).to_pylist()
        return pa.Table.from_pylist([key | row for row in func(group)], arrow_schema)

    return df.groupBy(*key_cols).applyInArrow(process_group, output_schema)


@dataclass(frozen=True)
class GroupTrainer:
    """Splits each group 80/20 and trains a copy of ``start`` on its training split.

    ``keys`` uniquely identify the examples within a group. A group's result is independent of
    other groups and of ``rows_per_shard``, the maximum number of its rows that one task handles.
    """

    groups: tuple[str, ...]
    keys: tuple[str, ...]
    start: Network
    schedule: TrainingConfig
    rows_per_shard: int = ROWS_PER_SHARD

    def __post_init__(self) -> None:
        if self.schedule.patience or self.schedule.solver == "lm":
            raise ValueError("Groups are trained by gradient descent, without patience")

    def fit(self, examples: DataFrame) -> DataFrame:
        """Train on materialized examples and return each group's keys and ``FIT_SCHEMA`` columns."""
        sizes_df = materialize(
            examples.groupBy(*self.groups).agg(F.expr("count(*) AS _size"))
        )
        is_large = F.col("_size") > self.rows_per_shard
        [(n_groups, n_large)] = sizes_df.agg(
            F.count("*"), F.count_if(is_large)
        ).collect()
        with_size_df = join_lookup(examples, sizes_df, self.groups, max_rows=n_groups)
        with_size_df = with_size_df.withColumn(
            "step", assign_step(self.keys, SEED, self.schedule.steps)
        )

        fits_df = self._fit_in_one_task(with_size_df.where(~is_large))
        if n_large:
            fits_df = fits_df.unionByName(
                self._fit_in_shards(with_size_df.where(is_large).drop("_size"))
            )
        return fits_df

    def _fit_in_one_task(self, examples: DataFrame) -> DataFrame:
        """Split, train and validate each group that fits in one shard in a single UDF call."""
        initial_network = self.start
        config = self.schedule
        sort_cols = ["_lot", *self.keys]

        def fit_group(group: pa.Table) -> Iterator[dict]:
            shuffled = group.sort_by([(name, "ascending") for name in sort_cols])
            block = as_block(shuffled.select(list(EXAMPLE_COLUMNS)).columns)
            training, validation = np.hsplit(block, [group["n_train"][0].as_py()])
            batches = _build_blocks(shuffled[: training.shape[1]])
            network = initial_network
            errors = [_half_mse(initial_network, training)]
            while not config.stop_reason(errors):
                [network] = run_minibatch_epoch(
                    [network], batches, config.learning_rate
                )
                errors.append(_half_mse(network, training))
            yield {
                "n_train": training.shape[1],
                "n_validation": validation.shape[1],
                "train_half_mse": errors[-1],
                "validation_half_mse": _half_mse(network, validation),
                "epochs": len(errors) - 1,
                "weights": network.to_lists(),
            }

        split_cols = {
            "_lot": seeded_key_hash(self.keys),
            "n_train": training_size("_size"),
        }
        return _apply_per_group(
            examples.withColumns(split_cols), self.groups, FIT_SCHEMA, fit_group
        )

    def _fit_in_shards(self, examples: DataFrame) -> DataFrame:
        """Train the large groups together, epoch by epoch, until each meets a stopping criterion."""
        spark = examples.sparkSession
        group_cols = self.groups
        fits_dir = new_scratch_path(spark, "group-fits")
        is_finished = (F.col("train_half_mse") <= self.schedule.tolerance) | (
            F.col("epochs") >= self.schedule.max_epochs
        )
        split_df = materialize(split_exact_by_group(examples, group_cols, self.keys))
        batches_df = self._stored_batches(split_df.where(F.col("split") == TRAIN))
        weights_df = (
            split_df.select(*group_cols)
            .distinct()
            .withColumn("flat", F.lit(self.start.weights))
        )
        nested_weights = nest_weights(self.start, lambda idx: f"flat[{idx}]").alias(
            "weights"
        )

        for epoch in count(1):
            for step in range(self.schedule.steps):
                weights_df = self._after_step(
                    weights_df, batches_df.where(F.col("step") == step)
                )
            models_df = weights_df.select(
                *group_cols, nested_weights, F.lit(epoch).alias("epochs")
            )
            scored_df = predict_by_group(split_df, models_df, group_cols, self.start)
            errors_df = compute_errors_by_split(
                scored_df.groupBy(*group_cols), LABEL, "prediction"
            )
            fits_df = write_table(
                join_lookup(models_df, errors_df, group_cols), f"{fits_dir}/{epoch}"
            )
            unfinished_df = fits_df.where(~is_finished)
            if unfinished_df.isEmpty():
                break
            weights_df = unfinished_df.selectExpr(
                *group_cols, "flatten(flatten(weights)) AS flat"
            )

        all_epochs_df = spark.read.schema(fits_df.schema).parquet(
            fits_dir, recursiveFileLookup=True
        )
        return all_epochs_df.where(is_finished)

    def _stored_batches(self, train_df: DataFrame) -> DataFrame:
        """Write the examples as packed blocks, partitioned by step to allow partition pruning."""

        def pack_shard(shard: pa.Table) -> Iterator[dict]:
            return ({"numbers": pack_block(block)} for block in _build_blocks(shard))

        shard_id = F.expr(f"draw DIV {self.rows_per_shard * self.schedule.steps}")
        block_keys = [*self.groups, "step", "shard"]
        packed_df = _apply_per_group(
            train_df.withColumn("shard", shard_id),
            block_keys,
            _PACKED_SCHEMA,
            pack_shard,
        )
        path = new_scratch_path(train_df.sparkSession, "batches")
        packed_df.write.partitionBy("step").parquet(path)
        return train_df.sparkSession.read.schema(packed_df.schema).parquet(path)

    def _after_step(self, weights_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
        """Apply one gradient step to each group's ``flat`` weights, sending them once per block."""
        template = self.start
        group_cols = list(self.groups)
        learning_rate = self.schedule.learning_rate

        def sum_gradients(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = batch["flat"].flatten().to_numpy().reshape(len(batch), -1)
                sums = [
                    np.append(
                        template.with_weights(group_weights).backpropagate(
                            inputs, labels
                        )[1],
                        len(labels),
                    )
                    for group_weights, (_, inputs, labels) in zip(
                        weights, unpack_blocks(batch, len(INPUTS))
                    )
                ]
                yield batch.select(group_cols).append_column("sums", pa.array(sums))

        totals_sql = ", ".join(
            f"sum(sums[{idx}])" for idx in range(len(template.weights) + 1)
        )
        update_sql = f"transform(flat, (w, at) -> w - nvl({learning_rate}D * sums[at] / element_at(sums, -1), 0))"
        schema = f"{blocks_df.select(*group_cols).schema.toDDL()}, sums ARRAY<DOUBLE>"
        path = new_scratch_path(blocks_df.sparkSession, "weights")
        with scratch_scope(blocks_df.sparkSession):
            with_weights_df = join_lookup(
                blocks_df,
                weights_df,
                group_cols,
                extra_row_bytes=template.weights.nbytes,
            )
            partials = with_weights_df.mapInArrow(sum_gradients, schema).groupBy(
                *group_cols
            )
            sums_df = partials.agg(F.expr(f"array({totals_sql}) AS sums"))
            joined_df = join_lookup(
                weights_df,
                sums_df,
                group_cols,
                "left",
                extra_row_bytes=template.weights.nbytes,
            )
            return write_table(
                joined_df.selectExpr(*group_cols, f"{update_sql} AS flat"), path
            )

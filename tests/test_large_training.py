"""Tests for training on tables large enough to trigger a mini-batch warmup epoch."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from flowcast.models import shards, solvers, training
from flowcast.models.estimator import NetworkRegressor
from flowcast.models.scoring import predict
from flowcast.models.start_weights import uniform_network
from flowcast.operators.scaling import Bounds, ColumnRange
from flowcast.plans import fitting, retraining, selection
from flowcast.plans.features import scaled_features
from flowcast.schemas import EXAMPLE_COLUMNS, SCALED_COLUMNS
from flowcast.sources.tables import create_small_dataframe
from flowcast.sources.workspace import materialize
from tests.support import settings

STEPS = 8


@pytest.fixture(scope="module")
def examples(spark):
    """Generate five days of examples whose label is a noisy cubic function of one feature."""
    rng = np.random.default_rng(1)
    inputs = rng.random((5_000, 10))
    labels = 0.2 + 0.5 * inputs[:, -1] ** 3 + rng.normal(0, 0.1, len(inputs))
    rows = [
        (i, i, 0, datetime(2025, 1, 1) + timedelta(days=i % 5), *values)
        for i, values in enumerate(np.column_stack([inputs, labels]).tolist())
    ]
    key_schema = (
        "example_id BIGINT, count_id BIGINT, obs_id BIGINT, window_start TIMESTAMP_NTZ"
    )
    value_schema = ", ".join(f"{name} DOUBLE" for name in EXAMPLE_COLUMNS)
    return materialize(
        create_small_dataframe(spark, rows, f"{key_schema}, {value_schema}")
    )


@pytest.fixture
def periods(examples):
    bounds = Bounds(dict.fromkeys(SCALED_COLUMNS, ColumnRange(1, 0.0, 1.0)))
    earlier_df = examples.where("count_id < 4000")
    later_df = examples.where("count_id >= 4000")
    return scaled_features(earlier_df, bounds), later_df


@pytest.fixture
def rows_read(monkeypatch):
    """Lower the mini-batch threshold and record the rows read by each step or full pass."""
    monkeypatch.setattr(shards, "MIN_STEP_ROWS", 400)
    monkeypatch.setattr(training, "OPENING_STEPS", STEPS)
    original_total = shards.Shards.total
    row_counts = {}

    def total_spy(self, work, step=None):
        sums = original_total(self, work, step)
        assert row_counts.setdefault(step, sums[0]) == sums[0]
        return sums

    monkeypatch.setattr(shards.Shards, "total", total_spy)
    return row_counts


def assert_all_rows_read(rows_read, n_rows):
    assert sum(rows_read[step] for step in range(STEPS)) == rows_read[None] == n_rows


def test_shard_count_above_core_count_is_a_multiple_of_cores():
    sizes = [0, 50_000, 24_000_000, 25_000_000, 150_000_000]
    assert [shards.choose_shard_count(n_rows, 1, cores=12) for n_rows in sizes] == [
        1,
        5,
        12,
        24,
        84,
    ]


def test_retraining_nearly_converges_in_one_epoch(periods, rows_read, tmp_path):
    networks = [
        uniform_network("logistic", (10, 1), 1).with_weights(np.zeros(11) + 0.4)
    ]
    one_epoch_config = training.TrainingConfig(solver="lm", tolerance=0.0, max_epochs=1)
    [row] = retraining.retrain_and_promote(
        *periods, networks, str(tmp_path), one_epoch_config
    ).collect()
    assert_all_rows_read(rows_read, 4_800)
    assert row.promoted and row.train_after < 0.007


def test_warmup_epoch_is_rolled_back_if_loss_increases(examples, rows_read):
    config = retraining.RETRAINING_SCHEDULE
    initial_network = uniform_network("logistic", (10, 1), 1)
    shard_options = {"standardize": True, "opening_steps": config.opening_steps}
    with shards.sharded(
        examples, EXAMPLE_COLUMNS, ["example_id"], 1, 1, **shard_options
    ) as dataset:
        [best] = training.train(dataset, [initial_network], config)
        [after_warmup] = training.run_warmup_epoch(dataset, [best.network], config)
    assert config.stop_reason(best.errors) == training.LEVELLED_OFF
    assert list(best.errors) == sorted(best.errors, reverse=True)
    assert after_warmup.pending is best.network and not after_warmup.errors


def test_deep_network_warmup_is_independent_of_shard_count(examples, rows_read):
    params = fitting.CONVERGENCE_PARAMS | fitting.DEEP_TANH_PARAMS | {"maxIter": 2}
    one_shard, four_shards = (
        NetworkRegressor(numShards=n, **params).fit(examples) for n in (1, 4)
    )
    assert_all_rows_read(rows_read, 5_000)
    assert four_shards.network.weights == pytest.approx(
        one_shard.network.weights, rel=1e-8, abs=1e-8
    )
    initial_loss, warmup_loss, final_loss = one_shard.getOrDefault(one_shard.errors)
    assert final_loss < warmup_loss < initial_loss / 2


def test_challenger_converges_on_full_training_set(spark, periods, rows_read, tmp_path):
    assert selection.network_vs_regression(*periods, str(tmp_path)).count() == 5_000
    assert_all_rows_read(rows_read, 3_200)
    errors = spark.read.parquet(f"{tmp_path}/errors").where("split = 'train'")
    errors = dict(errors.select("method", "half_mse").collect())
    last_epoch = max(spark.read.parquet(f"{tmp_path}/learning_curve").collect())
    assert last_epoch.stop_reason == training.LEVELLED_OFF
    assert last_epoch.half_mse == pytest.approx(errors["network"])
    assert errors["network"] < 0.99 * errors["linear"]


def test_all_candidates_share_warmup_epoch(examples, rows_read, tmp_path):
    ranking = selection.compare_models(examples, str(tmp_path), maxIter=10).collect()
    assert_all_rows_read(rows_read, 4_000)
    assert [row.n_train for row in ranking] == [4_000] * 7
    assert (
        max(ranking, key=lambda row: row.train_half_mse).candidate == selection.LINEAR
    )


def shard_into_batches(examples, n_shards):
    return shards.sharded(
        examples, EXAMPLE_COLUMNS, ["example_id"], 1, 1, n_shards, True, STEPS
    )


def test_is_falling_detects_large_or_sustained_loss_decrease():
    is_falling = training.TrainingConfig(solver="lm", patience=2).is_falling
    assert is_falling([1.0, 0.9]) and is_falling([1.0, 0.998, 0.996])
    assert not any(map(is_falling, [[1.0], [1.0, 0.998], [1.0, 0.9, 0.8999]]))


def test_mini_batch_training_continues_while_loss_decreases(
    examples, rows_read, monkeypatch
):
    second_order_steps = []

    def read_errors_spy(dataset, networks, derivatives, step=None, *args, **kwargs):
        second_order_steps.extend([step] * (derivatives == 2))
        return solvers.read_errors(
            dataset, networks, derivatives, step, *args, **kwargs
        )

    monkeypatch.setattr(training, "read_errors", read_errors_spy)
    noiseless_df = examples.withColumn(
        "volume", 0.2 + 0.5 * examples.volume_prev_slot**3
    )
    model = NetworkRegressor(
        maxIter=2, **fitting.CONVERGENCE_PARAMS, **fitting.DEEP_TANH_PARAMS
    ).fit(noiseless_df)
    assert_all_rows_read(rows_read, 5_000)
    assert second_order_steps == [*range(STEPS)] * 2
    [(mse,)] = (
        model.transform(noiseless_df)
        .selectExpr("avg(pow(volume - prediction, 2))")
        .collect()
    )
    initial_loss, warmup_loss, final_loss = model.getOrDefault(model.errors)
    assert (
        initial_loss
        > warmup_loss
        > final_loss
        == pytest.approx(mse / 2, rel=1e-10, abs=0)
    )


def test_float32_is_close_to_float64_and_independent_of_sharding(
    spark, examples, rows_read
):
    networks = [uniform_network("tanh", (10, 3, 1), 1)]
    with shard_into_batches(examples, 1) as dataset:
        [float64_result] = solvers.read_errors(dataset, networks, 2)
        [one_shard] = solvers.read_errors(dataset, networks, 2, precision=np.float32)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "170"}
    with settings(spark, small_batch_conf), shard_into_batches(examples, 3) as dataset:
        [three_shards] = solvers.read_errors(dataset, networks, 2, precision=np.float32)
    assert np.hstack(one_shard) == pytest.approx(np.hstack(float64_result), abs=1e-6)
    assert np.hstack(three_shards) == pytest.approx(np.hstack(one_shard), abs=1e-14)


def test_udf_takes_inputs_as_one_array_and_matches_local_predictions(spark, capsys):
    network = uniform_network("tanh", (2, *selection.CHALLENGER_PARAMS["hidden"], 1), 1)
    df = create_small_dataframe(
        spark, [(1, 0.25), (2, None), (None, 0.5), (-3, 0.75)], "a INT, b DOUBLE"
    )
    scored = predict(df, network, ["a", "b"])
    first, last = network.predict(np.array([[1, -3], [0.25, 0.75]]))
    assert [row.prediction for row in scored.collect()] == [first, None, None, last]
    scored.explain()
    assert "run_networks(array(" in capsys.readouterr().out


def test_step_assignment_is_stable_across_chunks_with_null_and_duplicate_keys(
    examples, rows_read, monkeypatch
):
    monkeypatch.setattr(shards, "_LOT_ROWS", 100)
    key_expr = "IF(example_id < 2500, NULL, example_id DIV 2) AS example_id"
    rekeyed_df = examples.selectExpr(key_expr, *EXAMPLE_COLUMNS)
    grouped_by_step = rekeyed_df.groupBy(shards.assign_step(["example_id"], 1, STEPS))

    def sum_labels_by_step(blocks):
        return sum(
            np.bincount([block.step], [block.labels.sum()], STEPS) for block in blocks
        )

    with shard_into_batches(rekeyed_df, 3) as dataset:
        actual = dict(enumerate(dataset.total(sum_labels_by_step)))
    assert actual == pytest.approx(
        dict(grouped_by_step.sum("volume").collect()), rel=1e-12
    )

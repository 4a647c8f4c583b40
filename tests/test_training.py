import subprocess
import sys
from itertools import product

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel

from flowcast.functions.numeric import half_mse
from flowcast.models import shards, training
from flowcast.models.estimator import NetworkRegressor
from flowcast.models.linear import LinearModel
from flowcast.models.solvers import descend
from flowcast.models.start_weights import uniform_network
from flowcast.models.store import load_networks
from flowcast.plans import fitting
from flowcast.queries import features_sql
from flowcast.queries import training as queries
from flowcast.queries.inputs import load_saved_networks
from flowcast.sources.tables import load_table, create_small_dataframe
from tests import brute_force
from tests.support import assert_rows, collect_sorted_rows, run_sql


@pytest.fixture
def saddle(spark):
    """Return samples of a saddle surface whose best linear fit is the constant 0.5."""
    grid = product(np.linspace(0, 1, 21).tolist(), repeat=2)
    rows = [(i, a, b, 0.1 + 0.8 * (a + b - 2 * a * b)) for i, (a, b) in enumerate(grid)]
    return create_small_dataframe(
        spark, rows, "example_id INT, a DOUBLE, b DOUBLE, volume DOUBLE"
    )


def test_ten_epochs_of_gradient_descent_match_brute_force(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 70)
    monkeypatch.setattr(shards, "MAX_COLLECTED_RESULTS", 2)
    examples = brute_force.feature_rows(awkward_dir)
    expected = []
    for network in load_saved_networks(spark, awkward_dir):
        layers = network.to_lists()
        for _ in range(10):
            layers = brute_force.gradient_descent_step(
                layers, network.activation, *examples
            )
        weights = brute_force.flatten_weights(layers)
        expected += [
            (network.name, *index, weight) for index, weight in weights.items()
        ]
    assert_rows(queries.fit_mlp_full_batch(spark, awkward_dir), expected)


def test_resumed_learning_curves_match_brute_force(
    spark, small_dir, tmp_path, monkeypatch
):
    examples = brute_force.feature_rows(small_dir)
    expected, final_weights = [], {}
    for network in load_saved_networks(spark, small_dir):
        layers = network.to_lists()
        activation = network.activation
        errors = [brute_force.half_mse(layers, activation, *examples)]
        while len(errors) == 1 or errors[-1] > 0.1:
            layers = brute_force.gradient_descent_step(layers, activation, *examples)
            errors.append(brute_force.half_mse(layers, activation, *examples))
        final_weights[network.name] = list(brute_force.flatten_weights(layers).values())
        last_epoch = len(errors) - 1
        expected += [
            (network.name, epoch, error, epoch == last_epoch)
            for epoch, error in enumerate(errors)
        ]

    epoch_calls = []
    original_run_epoch = training.run_epoch

    def crash_once(*args):
        epoch_calls.append(None)
        if len(epoch_calls) == 14:
            raise RuntimeError("stopped")
        return original_run_epoch(*args)

    monkeypatch.setattr(training, "run_epoch", crash_once)
    with pytest.raises(RuntimeError, match="stopped"):
        queries.train_until_tolerance(spark, small_dir, str(tmp_path))
    assert_rows(
        queries.train_until_tolerance(spark, small_dir, str(tmp_path)), expected
    )

    required_calls = 1 + max(epoch for _, epoch, *_ in expected)
    assert len(epoch_calls) == required_calls + 3
    for network in load_networks(spark, f"{tmp_path}/networks"):
        assert network.weights == pytest.approx(final_weights[network.name])


def test_evicted_shards_are_recomputed_deterministically(spark, small_dir, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 300)
    df = load_table(spark, small_dir, "feature_rows")
    networks = load_saved_networks(spark, small_dir)
    config = training.TrainingConfig(batches=3)
    fits = [training.Fit(networks[0], pending=networks[0])]
    with fitting.sharded_examples(df.repartition(5), config) as cached_shards:
        [before] = training.run_epoch(cached_shards, fits, config)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        [after] = training.run_epoch(cached_shards, fits, config)
    assert after.pending.weights.tolist() == before.pending.weights.tolist()


def test_executors_do_not_need_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        (uniform_network("tanh", (2, 1), 1), training.TrainingConfig(), descend)
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'flowcast' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_rejects_checkpoint_from_different_networks_or_data(spark, small_dir, tmp_path):
    df = load_table(spark, small_dir, "feature_rows")
    networks = load_saved_networks(spark, small_dir)
    config = training.TrainingConfig(solver="gd", tolerance=0.0, max_epochs=2)
    curves_df = fitting.train_until_tolerance(df, networks[:1], str(tmp_path), config)
    assert_rows(
        curves_df.select("epoch", "is_last"), [(0, False), (1, False), (2, True)]
    )
    fitting.train_until_tolerance(
        df.repartition(3), networks[:1], str(tmp_path), config
    )
    relabelled_df = df.withColumn("volume", df.volume + 0.3)
    for mismatched_args in [(df, networks[1:]), (relabelled_df, networks[:1])]:
        with pytest.raises(ValueError, match="belongs to other"):
            fitting.train_until_tolerance(*mismatched_args, str(tmp_path), config)


def test_default_solver_takes_one_step_per_mini_batch(spark):
    rows = [(i, i / 20, i % 3 / 10) for i in range(20)]
    examples_df = create_small_dataframe(spark, rows, "id INT, a DOUBLE, y DOUBLE")
    regressor = NetworkRegressor(
        inputCols=["a"], labelCol="y", keyCols=["id"], maxIter=1
    )
    model = regressor.fit(examples_df, {regressor.numBatches: 16})

    layers = uniform_network("logistic", (1, 3, 3, 1), 42).to_lists()
    batched_pdf = examples_df.withColumn(
        "step", shards.assign_step(["id"], 42, 16)
    ).toPandas()
    for _, batch in batched_pdf.groupby("step"):
        layers = brute_force.gradient_descent_step(
            layers, "logistic", batch[["a"]].values, batch.y.values
        )
    assert model.epochs == 1
    expected = list(brute_force.flatten_weights(layers).values())
    assert model.network.weights == pytest.approx(expected)


@pytest.mark.parametrize(
    "params",
    [{"numBatches": 5, "maxIter": 2}, fitting.CONVERGENCE_PARAMS],
    ids=["plain", "thorough"],
)
def test_shard_count_affects_only_floating_point_rounding(spark, small_dir, params):
    df = load_table(spark, small_dir, "feature_rows")
    baseline, *multi_shard_models = (
        NetworkRegressor(numShards=n, **params).fit(df) for n in (1, 4, 8)
    )
    for model in multi_shard_models:
        assert model.epochs == baseline.epochs
        assert model.network.weights == pytest.approx(
            baseline.network.weights, rel=1e-8, abs=1e-8
        )


def test_training_past_early_stopping_gives_negligible_improvement(spark, medium_dir):
    df = load_table(spark, medium_dir, "feature_rows")
    regressor = NetworkRegressor(**fitting.CONVERGENCE_PARAMS)
    model = regressor.fit(df)
    assert model.getOrDefault(model.stopReason) == training.LEVELLED_OFF

    extended_model = regressor.fit(
        df, {regressor.patience: 0, regressor.maxIter: 2 * model.epochs}
    )
    errors = extended_model.getOrDefault(extended_model.errors)
    assert errors == sorted(errors, reverse=True)
    assert errors[-1] > 0.99 * errors[model.epochs]


def test_network_fits_nonlinear_data_and_round_trips_in_pipeline(
    spark, saddle, tmp_path
):
    regressor = NetworkRegressor(
        inputCols=["a", "b"],
        hidden=[8],
        activation="tanh",
        numShards=2,
        **fitting.CONVERGENCE_PARAMS,
    )
    fitted = Pipeline(stages=[regressor.copy({regressor.maxIter: 15})]).fit(saddle)
    [(error,)] = (
        fitted.transform(saddle).agg(half_mse("volume", "prediction")).collect()
    )
    [(baseline_error,)] = saddle.selectExpr("var_pop(volume) / 2").collect()
    assert error < baseline_error / 10

    fitted.save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    assert collect_sorted_rows(loaded.transform(saddle)) == collect_sorted_rows(
        fitted.transform(saddle)
    )


def test_param_grid_fit_matches_individual_fits(saddle):
    regressor = NetworkRegressor(inputCols=["a", "b"], maxIter=1)
    param_grid = [{regressor.hidden: [2]}, {regressor.activation: "tanh"}]
    for param_map, grid_model in zip(
        param_grid, regressor.fit(saddle.repartition(5), param_grid), strict=True
    ):
        single_model = regressor.fit(saddle, param_map)
        assert grid_model.network.weights == pytest.approx(single_model.network.weights)


@pytest.mark.parametrize("setting", ["solver", "init", "activation"])
def test_rejects_unknown_param_values(saddle, setting):
    with pytest.raises(ValueError, match="magic"):
        NetworkRegressor(inputCols=["a", "b"], **{setting: "magic"}).fit(saddle)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_saved_network_is_close_to_linear_baseline_on_linear_data(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    weights_df = queries.fit_mlp(spark, data_dir, str(tmp_path))
    [saved_network] = load_networks(spark, f"{tmp_path}/networks")
    saved_weights = brute_force.flatten_weights(saved_network.to_lists())
    assert len(saved_weights) == 49
    assert_rows(
        weights_df, [(*index, weight) for index, weight in saved_weights.items()]
    )

    inputs, labels = brute_force.feature_rows(data_dir)
    linear_error = (
        np.mean((brute_force.fit_least_squares(inputs, labels)(inputs) - labels) ** 2)
        / 2
    )
    assert (
        brute_force.half_mse(saved_network.to_lists(), "logistic", inputs, labels)
        < 1.2 * linear_error
    )


def test_deep_network_forecasts_unseen_windows(spark, small_dir, tmp_path):
    forecasts_pdf = queries.fit_deep_tanh(spark, small_dir, str(tmp_path)).toPandas()
    splits = dict(list(forecasts_pdf.groupby("split")))
    n_examples = run_sql(small_dir, features_sql.TRAINING_EXAMPLES).num_rows
    assert len(splits["train"]) == int(0.8 * n_examples + 0.5)
    assert len(splits["train"]) + len(splits["validation"]) == n_examples
    assert (
        len(splits["test"]) == run_sql(small_dir, features_sql.TEST_EXAMPLES).num_rows
    )
    assert (forecasts_pdf.is_test == (forecasts_pdf.split == "test")).all()

    reported_errors = spark.read.parquet(f"{tmp_path}/errors").collect()
    for row in reported_errors:
        split_pdf = splits[row.split]
        baseline_error = (
            (split_pdf.volume - splits["train"].volume.mean()) ** 2
        ).mean()
        assert (
            (split_pdf.volume - split_pdf.forecast) ** 2
        ).mean() < baseline_error / 3
        nonzero_pdf = split_pdf[split_pdf.volume != 0]
        assert row.mape == pytest.approx(
            (nonzero_pdf.forecast / nonzero_pdf.volume - 1).abs().mean()
        )
    [network] = load_networks(spark, f"{tmp_path}/networks")
    assert (network.activation, network.sizes) == ("tanh", (10, *[3] * 16, 1))


def test_saved_candidates_and_split_reproduce_ranking(spark, small_dir, tmp_path):
    ranking = sorted(queries.compare_models(spark, small_dir, str(tmp_path)).collect())
    holdout_df = spark.read.parquet(f"{tmp_path}/held_out")
    df = load_table(spark, small_dir, "feature_rows")
    splits = [
        brute_force.extract_examples(df.join(holdout_df, "example_id", how))
        for how in ("anti", "semi")
    ]

    predict_linear = brute_force.fit_least_squares(*splits[0])
    errors = {
        "linear": [
            np.mean((predict_linear(inputs) - labels) ** 2) / 2
            for inputs, labels in splits
        ]
    }
    for network in load_networks(spark, f"{tmp_path}/networks"):
        layers, activation = network.to_lists(), network.activation
        errors[network.name] = [
            brute_force.half_mse(layers, activation, *split) for split in splits
        ]

    network_names = map("_".join, product(("logistic", "tanh"), ("16x3", "2x3", "2x8")))
    assert [row.candidate for row in ranking] == ["linear", *network_names]
    expected_order = sorted(errors, key=lambda name: errors[name][1])
    for row in ranking:
        assert [row.train_half_mse, row.validation_half_mse] == pytest.approx(
            errors[row.candidate]
        )
        assert [row.n_train, row.n_validation] == [len(labels) for _, labels in splits]
        assert row.place == expected_order.index(row.candidate) + 1
    best_df = spark.read.parquet(f"{tmp_path}/ranking").where("is_best")
    assert [row.candidate for row in best_df.collect()] == expected_order[:1]
    saved_linear_model = LinearModel.load(spark, f"{tmp_path}/linear")
    assert saved_linear_model.intercept == pytest.approx(
        predict_linear(np.zeros((1, 10)))[0]
    )


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (queries.fit_mlp, 49),
        (queries.train_until_tolerance, 0),
        (queries.fit_deep_tanh, 0),
        (queries.compare_models, 7),
        (queries.network_vs_regression, 0),
        (queries.retrain_and_promote, 4),
        (queries.passages_to_test_forecasts, 0),
        (queries.fit_per_area, 0),
        (queries.tune_per_series, 0),
        (queries.fit_linear_baseline, 0),
        (queries.weather_ablation, 4),
        (queries.daily_backtest, 0),
        (queries.train_and_validate, 2),
        (queries.passages_to_model, 2),
        (queries.train_and_test_from_files, 3),
    ],
)
def test_training_queries_handle_empty_input(spark, empty_dir, query, size):
    rows = [row.asDict() for row in query(spark, empty_dir).collect()]
    assert len(rows) == size
    assert all(
        value is None for row in rows for name, value in row.items() if "mse" in name
    )


def test_gradient_descent_on_empty_input_leaves_weights_unchanged(spark, empty_dir):
    expected = [
        (network.name, *index, weight)
        for network in load_saved_networks(spark, empty_dir)
        for index, weight in brute_force.flatten_weights(network.to_lists()).items()
    ]
    assert_rows(queries.fit_mlp_full_batch(spark, empty_dir), expected)

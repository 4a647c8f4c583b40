"""Tests for per-area and per-series networks."""

import numpy as np
import pyarrow as pa
import pytest

from flowcast.models.row_by_row import fine_tune_per_group
from flowcast.models.training import TrainingConfig
from flowcast.plans import local_models
from flowcast.plans.features import PAIR_ORDER
from flowcast.queries import features_sql, inputs, training
from flowcast.schemas import SERIES
from flowcast.sources.workspace import materialize
from tests import awkward_tables, brute_force
from tests.support import assert_rows, collect_sorted_rows, run_sql, settings


def load_grouped_examples(data_dir, sql, keys):
    pdf = run_sql(
        data_dir, f"FROM ({sql}) ORDER BY {features_sql.PAIR_ORDER}"
    ).to_pandas()
    groups = pdf.groupby(list(keys))
    return {
        key: brute_force.extract_examples(pa.Table.from_pandas(group))
        for key, group in groups
    }


def get_scaled_area_examples(data_dir, pairs_sql, area_id):
    """Return an area's examples, scaled using the bounds of that area's training pairs."""
    area_pairs_sql, training_pairs_sql = (
        f"FROM ({sql}) WHERE area_id = {area_id}"
        for sql in (pairs_sql, features_sql.TRAINING_PAIRS)
    )
    return run_sql(
        data_dir,
        features_sql.lag_features_query(
            features_sql.scale_pairs_query(area_pairs_sql, training_pairs_sql)
        ),
    )


@pytest.fixture(scope="module")
def start(spark, awkward_dir):
    return inputs.load_saved_networks(spark, awkward_dir)[-1]


@pytest.fixture(scope="module")
def tuned_by_brute_force(awkward_dir, start):
    layers_by_series = {}
    for series, (features, labels) in load_grouped_examples(
        awkward_dir, features_sql.TRAINING_EXAMPLES, SERIES
    ).items():
        layers = start.to_lists()
        for row, label in zip(features, labels, strict=True):
            layers = brute_force.gradient_descent_step(layers, "tanh", row, label)
        layers_by_series[series] = layers
    return layers_by_series


@pytest.mark.parametrize(
    ("query", "judged_on"),
    [
        (training.tune_per_series, features_sql.TRAINING_EXAMPLES),
        (training.score_tuned_series, features_sql.TEST_EXAMPLES),
    ],
    ids=["training period", "test period"],
)
def test_fine_tuning_matches_brute_force(
    spark, awkward_dir, start, tuned_by_brute_force, query, judged_on
):
    expected = [
        (
            *map(int, series),
            len(examples[1]),
            brute_force.half_mse(start.to_lists(), "tanh", *examples),
            brute_force.half_mse(tuned_by_brute_force[series], "tanh", *examples),
        )
        for series, examples in load_grouped_examples(
            awkward_dir, judged_on, SERIES
        ).items()
        if series in tuned_by_brute_force
    ]
    assert_rows(query(spark, awkward_dir), expected)


@pytest.mark.parametrize("min_stack", [1, 99], ids=["stacked", "alone"])
def test_fine_tuning_is_independent_of_chunk_and_arrow_batch_size(
    spark, awkward_dir, start, tuned_by_brute_force, monkeypatch, min_stack
):
    monkeypatch.setattr("flowcast.models.row_by_row.MIN_STACK", min_stack)
    examples = materialize(inputs.build_training_features(spark, awkward_dir).rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        tuned = fine_tune_per_group(
            examples, SERIES, PAIR_ORDER, start, 0.1, examples.count() // 5
        )
        assert_rows(
            tuned,
            [(*map(int, key), layers) for key, layers in tuned_by_brute_force.items()],
        )


def test_fine_tuning_returns_no_rows_without_initial_network(spark, tmp_path):
    data_dir = awkward_tables.write(
        tmp_path, {**awkward_tables.build(), "networks": []}
    )
    assert training.tune_per_series(spark, data_dir).isEmpty()


def test_saved_area_models_reproduce_reported_metrics(spark, awkward_dir, tmp_path):
    test_metrics = training.score_per_area(spark, awkward_dir, str(tmp_path))
    models = spark.read.parquet(str(tmp_path)).collect()
    assert sorted(model.area_id for model in models) == [-4, 1, 2]

    expected = []
    for model in models:
        area_examples = get_scaled_area_examples(
            awkward_dir, features_sql.TRAINING_PAIRS, model.area_id
        )
        assert (
            model.n_train
            == int(0.8 * len(area_examples) + 0.5)
            == len(area_examples) - model.n_validation
        )
        assert model.epochs >= 1 and model.train_half_mse <= 0.1
        total_loss = model.n_train * model.train_half_mse
        total_loss += model.n_validation * model.validation_half_mse
        expected_loss = brute_force.half_mse(
            model.weights, "logistic", *brute_force.extract_examples(area_examples)
        )
        assert total_loss / len(area_examples) == pytest.approx(expected_loss)

        test_examples = get_scaled_area_examples(
            awkward_dir, features_sql.TEST_PAIRS, model.area_id
        )
        features, labels = brute_force.extract_examples(test_examples)
        predictions = brute_force.predict(model.weights, "logistic", features)
        _, min_volume, max_volume = model.bounds.volume
        counts = test_examples["vehicles"].to_numpy()
        forecasts = predictions * (max_volume - min_volume) + min_volume
        mape = np.abs(forecasts[counts != 0] / counts[counts != 0] - 1).mean()
        half_mse = np.mean((predictions - labels) ** 2) / 2
        expected.append(
            (model.area_id, len(counts), int((counts == 0).sum()), half_mse, mape)
        )
    assert_rows(test_metrics, expected)


def test_area_model_is_independent_of_other_areas(spark, awkward_dir, tmp_path):
    counts, weather = inputs.load_training_period(spark, awkward_dir)
    multi_area_fit = training.fit_per_area(spark, awkward_dir).where("area_id = 2")
    single_area_fit = local_models.fit_per_area(
        counts.where("area_id = 2"), weather, str(tmp_path)
    )
    assert_rows(
        single_area_fit.select(multi_area_fit.columns),
        collect_sorted_rows(multi_area_fit),
    )


def test_sharded_area_training_matches_unsharded(spark, awkward_dir, tmp_path):
    tables = inputs.load_training_period(spark, awkward_dir)
    config = TrainingConfig(batches=3, max_epochs=2)
    unsharded = local_models.fit_per_area(*tables, f"{tmp_path}/whole", config)
    sharded = local_models.fit_per_area(
        *tables, f"{tmp_path}/sharded", config, rows_per_shard=300
    )
    assert {row.n_train > 300 for row in unsharded.collect()} == {True, False}
    assert_rows(sharded, collect_sorted_rows(unsharded))

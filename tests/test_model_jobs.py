"""Tests for the model evaluation, retraining and forecasting jobs, and for autocorrelation."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowcast.models.autocorrelation import autocorrelation
from flowcast.models.linear import LinearModel
from flowcast.models.store import load_networks
from flowcast.models.training import LEVELLED_OFF, TrainingConfig
from flowcast.operators.scaling import Bounds
from flowcast.plans import retraining
from flowcast.plans.passage_forecasts import passages_to_test_forecasts
from flowcast.queries import counts_sql, features_sql, files_sql, inputs
from flowcast.queries import training as queries
from flowcast.schemas import INPUTS, LAGS, TABLE_SCHEMAS, WINDOW_KEYS
from flowcast.sources import readers
from flowcast.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import SimulatedCrash, assert_rows, export_files, run_sql

TRAIN_AND_TEST_SQL = f"""
SELECT false AS is_test, * FROM ({features_sql.TRAINING_EXAMPLES})
UNION ALL SELECT true, * FROM ({features_sql.TEST_EXAMPLES})"""


def predict_brute_force(network, examples):
    return brute_force.predict(
        network.to_lists(), network.activation, examples[[*INPUTS]].values
    )


def unscale_volumes(spark, output_dir, scaled):
    _, min_volume, max_volume = Bounds.load(spark, f"{output_dir}/bounds")["volume"]
    return np.asarray(scaled) * (max_volume - min_volume) + min_volume


def test_converged_network_outperforms_linear_regression(spark, medium_dir, tmp_path):
    actual = queries.network_vs_regression(spark, medium_dir, str(tmp_path)).toPandas()
    examples = run_sql(medium_dir, TRAIN_AND_TEST_SQL).to_pandas()
    rows = examples.merge(
        actual, on=["is_test", "count_id", "obs_id"], suffixes=("", "_counted")
    )
    train = rows[rows.split == "train"]
    assert len(rows) == len(actual) == len(examples)
    assert len(train) == int(0.8 * (~rows.is_test).sum() + 0.5)

    [network] = load_networks(spark, f"{tmp_path}/networks")
    predict_linear = brute_force.fit_least_squares(
        train[[*INPUTS]].values, train.volume.values
    )
    linear_model = LinearModel.load(spark, f"{tmp_path}/linear")
    assert linear_model.intercept == pytest.approx(predict_linear(np.zeros((1, 10)))[0])
    errors = (
        pq.read_table(tmp_path / "errors")
        .to_pandas()
        .set_index(["split", "method"])
        .half_mse
    )
    for method, scaled in [
        ("network", predict_brute_force(network, rows)),
        ("linear", predict_linear(rows[[*INPUTS]].values)),
        ("naive", rows.volume_prev_window),
    ]:
        expected = unscale_volumes(spark, tmp_path, scaled)
        assert rows[f"{method}_forecast"].values == pytest.approx(expected, abs=1e-6)
        for split, error in (
            ((scaled - rows.volume) ** 2 / 2).groupby(rows.split).mean().items()
        ):
            assert errors[split, method] == pytest.approx(error)
    for split in ("train", "validation"):
        assert errors[split, "network"] < 0.99 * errors[split, "linear"]

    last_epoch = (
        pq.read_table(tmp_path / "learning_curve").sort_by("epoch").to_pylist()[-1]
    )
    assert last_epoch["stop_reason"] == LEVELLED_OFF
    assert last_epoch["half_mse"] == pytest.approx(errors["train", "network"])


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_retraining_promotes_only_improved_networks(
    spark, request, tmp_path, monkeypatch, folder
):
    data_dir = request.getfixturevalue(folder)
    networks = inputs.load_saved_networks(spark, data_dir)
    periods = inputs.build_train_test_inputs(spark, data_dir)
    config = TrainingConfig(solver="lm", tolerance=0.0, max_epochs=20)
    report = retraining.retrain_and_promote(
        *periods, networks, str(tmp_path), config
    ).collect()

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Bounds, "save", simulate_crash)
        retraining.retrain_and_promote(*periods, [], str(tmp_path))

    examples = run_sql(data_dir, TRAIN_AND_TEST_SQL).to_pandas()
    days = examples.window_start.dt.date
    splits = {
        "train": examples[days < days.max()],
        "holdout": examples[days == days.max()],
    }
    old, new, serving = (
        {
            network.name: network
            for network in load_networks(spark, f"{tmp_path}/{name}")
        }
        for name in ("old_networks", "new_networks", "networks")
    )
    assert sorted(row.model_name for row in report) == [
        network.name for network in networks
    ]
    for row in report:
        versions = {"before": old[row.model_name], "after": new[row.model_name]}
        for split, rows in splits.items():
            assert row[f"n_{split}"] == len(rows)
            for version, network in versions.items():
                error = (
                    (predict_brute_force(network, rows) - rows.volume) ** 2
                ).mean() / 2
                assert row[f"{split}_{version}"] == pytest.approx(error)
        assert row.train_after < row.train_before
        assert (
            folder == "awkward_dir"
            or row.train_after < splits["train"].volume.var() / 4
        )
        assert row.promoted == (row.holdout_after < row.holdout_before)
        expected_network = versions["after" if row.promoted else "before"]
        assert serving[row.model_name].to_lists() == expected_network.to_lists()


def test_passage_pipeline_forecasts_train_and_test_periods(
    spark, awkward_dir, tmp_path
):
    def build_join_query(op):
        counts = f"""(SELECT *, 0 AS count_id FROM ({counts_sql.WINDOW_COUNTS})
                      WHERE window_start {op} '2025-03-30')"""
        return features_sql.weather_join_query(
            counts, f"(FROM observed WHERE obs_date {op} '2025-03-30')"
        )

    def build_features_query(op):
        return features_sql.lag_features_query(
            features_sql.scale_pairs_query(build_join_query(op), build_join_query("<"))
        )

    sql = f"""
        WITH passages AS ({files_sql.PASSAGES}),
        places AS (
            SELECT line_id, row_number() OVER (ORDER BY is_test, area_id::TEXT, line_no) AS obs_id
            FROM weather_lines
        ),
        observed AS (FROM ({files_sql.WEATHER}) JOIN places USING (line_id))
        FROM ({build_features_query("<")}) UNION ALL FROM ({build_features_query(">=")})"""
    expected = run_sql(awkward_dir, sql).to_pandas()
    output_dir = tmp_path / "out"
    tables = ("passage_lines", "weather_lines")
    input_dirs = [
        export_files(awkward_dir, table, tmp_path / table) for table in tables
    ]
    forecasts_df = passages_to_test_forecasts(
        spark, *input_dirs, str(output_dir), "2025-03-30"
    )
    [network] = load_networks(spark, f"{output_dir}/networks")
    expected["prediction"] = predict_brute_force(network, expected)
    expected["forecast"] = unscale_volumes(spark, output_dir, expected.prediction)
    columns = [
        *WINDOW_KEYS,
        "obs_id",
        "vehicles",
        "volume",
        *LAGS,
        "prediction",
        "forecast",
    ]
    expected_rows = pa.Table.from_pandas(expected[columns]).to_pylist()
    assert_rows(
        forecasts_df.drop("split", "epochs"), [row.values() for row in expected_rows]
    )

    n_test = int((expected.window_start >= "2025-03-30").sum())
    n_train = int(0.8 * (len(expected) - n_test) + 0.5)
    sizes = [
        ("train", n_train),
        ("validation", len(expected) - n_test - n_train),
        ("test", n_test),
    ]
    assert_rows(spark.read.parquet(f"{output_dir}/errors").select("split", "n"), sizes)
    assert readers.read_features(spark, f"{output_dir}/test").count() == n_test > 0
    counts_df = readers.read_volumes(spark, f"{output_dir}/counts")
    assert counts_df.where("is_test != (date(window_start) >= '2025-03-30')").isEmpty()


@pytest.mark.parametrize("unit", [1, 10**16])
def test_autocorrelation_merges_exactly_across_time_ranges(spark, unit):
    rng = random.Random(1)
    start = datetime(1969, 12, 31)
    volumes = {window: rng.randrange(50) for window in range(200) if rng.random() < 0.8}
    rows = [
        (
            window,
            area,
            1,
            start + timedelta(minutes=20 * window),
            0,
            unit * (volume if area else 7),
        )
        for window, volume in volumes.items()
        for area in (0, 1)
    ]
    expected = []
    for lag in (1, 2, 3):
        pairs = [
            (volumes[i - lag], volume)
            for i, volume in volumes.items()
            if i - lag in volumes
        ]
        correlation = np.corrcoef(pairs, rowvar=False)[0, 1].item()
        expected += [
            (0, 1, 0, lag, len(pairs), None),
            (1, 1, 0, lag, len(pairs), correlation),
        ]
    assert_rows(
        autocorrelation(
            create_small_dataframe(spark, rows, TABLE_SCHEMAS["volumes"]), 3
        ),
        expected,
    )

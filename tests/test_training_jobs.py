"""End-to-end tests for jobs that train a network from directories of CSV files."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from flowcast.cli import main
from flowcast.models.store import load_networks
from flowcast.operators.scaling import Bounds
from flowcast.plans import forecasts, training
from flowcast.queries import features_sql, files_sql
from flowcast.queries import training as queries
from flowcast.sources import readers
from flowcast.sources.outputs import list_stale_runs
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    export_files,
    collect_sorted_rows,
    run_sql,
)


def assert_reproducible(spark, metrics, examples_df, model_dir):
    """Assert that the saved network and split reproduce the reported row counts and errors."""
    [network] = load_networks(spark, f"{model_dir}/networks")
    assert (network.activation, network.sizes) == ("logistic", (10, 3, 3, 1))
    holdout_df = spark.read.parquet(f"{model_dir}/held_out")
    for split, how in [("train", "anti"), ("validation", "semi")]:
        inputs, labels = brute_force.extract_examples(
            examples_df.join(holdout_df, holdout_df.columns, how)
        )
        assert metrics[split].n == len(labels)
        expected = brute_force.half_mse(network.to_lists(), "logistic", inputs, labels)
        assert metrics[split].half_mse == pytest.approx(expected)
    assert metrics["train"].n == int(0.8 * examples_df.count() + 0.5)
    assert metrics["train"].half_mse <= 0.1
    assert {row.epochs for row in metrics.values()} == {metrics["train"].epochs} != {0}


def collect_by_split(metrics_df):
    return {row.split: row for row in metrics_df.collect()}


def test_training_on_matrix_files(spark, small_dir, tmp_path):
    matrix_dir = export_files(small_dir, "feature_lines", tmp_path / "matrix")
    metrics = collect_by_split(
        training.train_and_validate(spark, matrix_dir, f"{tmp_path}/model")
    )
    assert_reproducible(
        spark, metrics, readers.read_features(spark, matrix_dir), f"{tmp_path}/model"
    )

    [scores] = forecasts.score_feature_files(
        spark, matrix_dir, f"{tmp_path}/model"
    ).collect()
    total_error = sum(row.n * row.half_mse for row in metrics.values())
    assert scores.n * scores.half_mse == pytest.approx(total_error)


def test_rerun_after_crash_leaves_one_complete_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def crash(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(training, "write_errors", crash)
        queries.train_and_validate(spark, awkward_dir, str(tmp_path))
    metrics_df = queries.train_and_validate(spark, awkward_dir, str(tmp_path))

    output_names = sorted(path.name for path in tmp_path.glob("[a-z]*"))
    assert output_names == ["errors", "held_out", "networks"]
    assert list_stale_runs(spark, str(tmp_path)) == []
    assert_rows(
        queries.train_and_validate(spark, awkward_dir), collect_sorted_rows(metrics_df)
    )


def test_training_and_testing_from_raw_files(spark, small_dir, tmp_path):
    for period, condition in [("train", "NOT is_test"), ("test", "is_test")]:
        export_files(small_dir, "volume_lines", tmp_path / period / "counts", condition)
        export_files(
            small_dir, "weather_lines", tmp_path / period / "weather", condition
        )
    output_dir = f"{tmp_path}/out"
    input_dirs = f"{tmp_path}/train", f"{tmp_path}/test"
    metrics = collect_by_split(
        training.train_and_test_from_files(spark, *input_dirs, output_dir)
    )
    assert_reproducible(
        spark, metrics, readers.read_features(spark, f"{output_dir}/train"), output_dir
    )

    [network] = load_networks(spark, f"{output_dir}/networks")
    inputs, labels = brute_force.extract_examples(
        readers.read_features(spark, f"{output_dir}/test")
    )
    predictions = brute_force.predict(network.to_lists(), "logistic", inputs)
    _, min_volume, max_volume = Bounds.load(spark, f"{output_dir}/bounds")["volume"]
    counts = (labels * (max_volume - min_volume) + min_volume).round()
    abs_errors = abs(predictions - labels) * (max_volume - min_volume)
    assert metrics["test"].n == len(
        run_sql(small_dir, f"FROM ({files_sql.MATRICES}) WHERE is_test")
    )
    assert metrics["test"].half_mse == pytest.approx(
        ((predictions - labels) ** 2).mean() / 2
    )
    assert metrics["test"].mape == pytest.approx(
        (abs_errors[counts > 0] / counts[counts > 0]).mean()
    )

    profile_df = spark.read.parquet(f"{output_dir}/box_stats")
    assert_matches_sql(profile_df, small_dir, files_sql.WEATHER_PROFILE)


def test_training_from_passage_lines(spark, awkward_dir, tmp_path):
    metrics = collect_by_split(
        queries.passages_to_model(spark, awkward_dir, str(tmp_path))
    )
    expected_sql = f"""
        WITH passages AS ({files_sql.PASSAGES}),
        weather AS (SELECT *, line_id AS obs_id FROM ({files_sql.WEATHER}) WHERE NOT is_test)
        FROM ({features_sql.PASSAGE_EXAMPLES})"""
    pq.write_table(run_sql(awkward_dir, expected_sql), tmp_path / "expected.parquet")
    assert_reproducible(
        spark, metrics, spark.read.parquet(f"{tmp_path}/expected.parquet"), tmp_path
    )


def test_model_trained_from_passages_scores_its_own_count_files(
    spark, small_dir, tmp_path
):
    passages_dir = export_files(small_dir, "passage_lines", tmp_path / "passages")
    weather_dir = export_files(small_dir, "weather_lines", tmp_path / "weather")
    output_dir = f"{tmp_path}/out"
    metrics = training.passages_to_model(
        spark, passages_dir, weather_dir, output_dir
    ).collect()

    scoring_dirs = f"{output_dir}/counts", weather_dir, output_dir
    assert [
        row.n for row in forecasts.score_test_files(spark, *scoring_dirs).collect()
    ] == [0]
    [scores] = forecasts.score_test_files(
        spark, *scoring_dirs, period="train"
    ).collect()
    assert scores.n == sum(row.n for row in metrics)
    assert scores.half_mse == pytest.approx(
        sum(row.n * row.half_mse for row in metrics) / scores.n
    )


def test_cli_runs_jobs_and_queries(spark, small_dir, tmp_path, capsys):
    passages_dir = export_files(small_dir, "passage_lines", tmp_path / "passages")
    main(["job", "count_passage_files", passages_dir, f"{tmp_path}/counts"])
    assert "|time_window" in capsys.readouterr().out

    main(["query", "read_passage_files", small_dir, "--save", f"{tmp_path}/typed"])
    saved_df = spark.read.parquet(f"{tmp_path}/typed")
    assert_matches_sql(saved_df, small_dir, files_sql.PASSAGES)


def test_cli_pipeline_preserves_test_period_end_to_end(spark, small_dir, tmp_path):
    is_test_expr = "regexp_matches(line, '2025-03-3')"
    for table, dataset in [("passage_lines", "passages"), ("weather_lines", "weather")]:
        sql = f"SELECT {is_test_expr}, area_id, line FROM {table} WHERE line_no > 1 ORDER BY line_id"
        lines_by_partition = defaultdict(lambda: ["header"])
        for is_test, area, line in zip(
            *run_sql(small_dir, sql).to_pydict().values(), strict=True
        ):
            lines_by_partition[
                f"{dataset}/is_test={str(is_test).lower()}/area_id={area}"
            ].append(line)
        for partition_dir, lines in lines_by_partition.items():
            (tmp_path / partition_dir).mkdir(parents=True)
            (tmp_path / partition_dir / "a.csv").write_bytes("\n".join(lines).encode())

    for job, *dir_names in [
        ("count_passage_files", "passages", "counted"),
        ("build_feature_files", "counted/counts", "weather", "matrix"),
        ("train_and_validate", "matrix/train", "model"),
        ("score_feature_files", "matrix/test", "model"),
    ]:
        main(
            [
                "job",
                job,
                *(f"{tmp_path}/{name}" for name in dir_names),
                f"--save={tmp_path}/last",
            ]
        )

    test_rows = pq.read_table(tmp_path / "matrix/test_rows")
    assert (
        pq.read_table(tmp_path / "last")["n"].to_pylist() == [test_rows.num_rows] != [0]
    )
    assert {timestamp.day for timestamp in test_rows["window_start"].to_pylist()} == {
        30,
        31,
    }
    volumes_by_period = readers.read_volumes(
        spark, f"{tmp_path}/counted/counts"
    ).groupBy("is_test")
    expected_sql = f"""
        SELECT {is_test_expr}, count(*) FROM ({files_sql.PASSAGES}) JOIN passage_lines USING (line_id)
        GROUP BY ALL"""
    assert_rows(
        volumes_by_period.sum("volume"),
        collect_sorted_rows(run_sql(small_dir, expected_sql)),
    )


def test_cli_passes_params_to_network(spark, small_dir, tmp_path):
    matrix_dir = export_files(small_dir, "feature_lines", tmp_path / "matrix")
    params_json = '{"hidden": [5], "activation": "tanh", "maxIter": 1}'
    main(
        [
            "job",
            "train_and_validate",
            matrix_dir,
            f"{tmp_path}/model",
            "--params",
            params_json,
        ]
    )
    [network] = load_networks(spark, f"{tmp_path}/model/networks")
    assert network.name == "tanh_1x5"

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.models.linear import LinearModel
from flowcast.operators.moments import compute_correlations
from flowcast.plans import selection
from flowcast.queries import features_sql, training
from flowcast.schemas import INPUTS
from flowcast.sources.tables import load_table
from tests import brute_force
from tests.support import assert_rows, run_sql


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_fitted_values_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    inputs, labels = brute_force.extract_examples(
        run_sql(data_dir, "FROM feature_rows ORDER BY 1")
    )
    fitted = (
        training.fit_linear_baseline(spark, data_dir).orderBy("example_id").toPandas()
    )
    assert fitted.label.tolist() == labels.tolist()
    expected = brute_force.fit_least_squares(inputs, labels)(inputs)
    assert fitted.prediction.tolist() == pytest.approx(expected, abs=1e-10)


def test_fit_handles_constant_collinear_and_large_offset_features(
    spark, small_dir, tmp_path
):
    df = load_table(spark, small_dir, "feature_rows").withColumns(
        {
            "precipitation": F.lit(0.1),
            "sea_pressure": F.expr("3 * pressure - temperature"),
        }
    )
    inputs, labels = brute_force.extract_examples(df.orderBy("example_id"))
    offset_df = df.withColumn("tollgate_id", F.col("tollgate_id") + 1e7)
    fitted = (
        selection.fit_linear_baseline(offset_df, str(tmp_path))
        .orderBy("example_id")
        .toPandas()
    )

    expected = brute_force.fit_least_squares(inputs, labels)(inputs)
    assert fitted.prediction.tolist() == pytest.approx(expected, abs=1e-9)
    assert (
        LinearModel.load(spark, f"{tmp_path}/linear").coefficients["precipitation"] == 0
    )


@pytest.mark.parametrize("size", [1, 4])
def test_fit_handles_fewer_rows_than_features(spark, small_dir, tmp_path, size):
    df = (
        load_table(spark, small_dir, "feature_rows")
        .na.drop()
        .orderBy("example_id")
        .limit(size)
    )
    fitted = selection.fit_linear_baseline(df, str(tmp_path)).toPandas()
    inputs, labels = brute_force.extract_examples(df)
    expected = brute_force.fit_least_squares(inputs, labels)(inputs)
    assert fitted.prediction.tolist() == pytest.approx(expected, abs=1e-12)


def test_ablation_matches_brute_force(spark, awkward_dir):
    inputs, labels = brute_force.feature_rows(awkward_dir)
    feature_sets = {
        "all": range(10),
        "no_weather": [0, 8, 9],
        "no_lags": range(8),
        "none": [],
    }
    expected = []
    for name, column_indices in feature_sets.items():
        selected_inputs = inputs[:, list(column_indices)]
        residuals = (
            brute_force.fit_least_squares(selected_inputs, labels)(selected_inputs)
            - labels
        )
        expected.append((name, len(labels), np.mean(residuals**2) / 2))
    assert_rows(training.weather_ablation(spark, awkward_dir), expected)


def test_backtest_matches_daily_refit(spark, medium_dir):
    examples = run_sql(medium_dir, features_sql.TRAINING_EXAMPLES).to_pandas()
    days = examples.window_start.dt.date
    expected = []
    for day in sorted(set(days))[2:]:
        train_pdf, test_pdf = examples[days < day], examples[days == day]
        non_constant_columns = [
            name for name in INPUTS if train_pdf[name].nunique() > 1
        ]
        predict = brute_force.fit_least_squares(
            train_pdf[non_constant_columns], train_pdf.volume
        )
        residuals = predict(test_pdf[non_constant_columns]) - test_pdf.volume
        expected.append((day, len(train_pdf), len(test_pdf), np.mean(residuals**2) / 2))
    assert expected
    assert_rows(training.daily_backtest(spark, medium_dir), expected)


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(1000).selectExpr(
        "id AS up", "1e9 - id / 8 AS down", "0.1D AS flat"
    )
    assert_rows(
        compute_correlations(df, df.columns),
        [
            ("up", "down", 1000, -1.0),
            ("up", "flat", 1000, None),
            ("down", "flat", 1000, None),
        ],
    )

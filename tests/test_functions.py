import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from flowcast.functions import clock, neural, numeric, text
from tests.support import assert_rows, settings


def evaluate(spark, function, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            text.parse_timestamp,
            {" 2025-03-30 02:20:00\r": datetime(2025, 3, 30, 2, 20)},
            [
                "2025-02-30 08:00:00",
                "2025-3-8 07:00:00",
                "2025-03-08 07:00",
                "2025-03-08 24:00:00",
            ],
        ),
        (
            text.parse_date,
            {"\t2024-02-29 ": date(2024, 2, 29)},
            ["2025-02-29", "2025-03", ""],
        ),
        (text.parse_hour, {"0": 0, "03": 3, "23": 23}, ["24", "003", "-3", "noon"]),
        (
            text.parse_code,
            {"01": 1, "\x0b2\x0c": 2},
            ["NA", "+1", "1.0", "1234567890", "٣"],
        ),
        (
            text.parse_number,
            {"1.0132E3": 1013.2, "-3": -3.0, " +3.6e-05\r": 3.6e-05},
            ["NaN", "inf", "1e999", "-1e999", "1.5d", "0x1p3", "11.8°", "", None],
        ),
        (
            clock.parse_window_label,
            {
                "2025-03-28 07:20:00||2025-03-28 07:40:00": datetime(
                    2025, 3, 28, 7, 20
                ),
                "[2025-03-28 07:20:00||2025-03-28 07:40:00)": datetime(
                    2025, 3, 28, 7, 20
                ),
            },
            ["[[2025-03-28 07:20:00", "2025-03-19 15:", "x2025-03-28 07:20:00"],
        ),
    ],
    ids=["timestamp", "date", "hour", "code", "number", "label"],
)
def test_parsers_accept_only_valid_formats(spark, parse, accepted, refused):
    expected = [*accepted.values(), *[None] * len(refused)]
    assert evaluate(spark, parse, [*accepted, *refused]) == expected


def test_split_fields_splits_on_quoted_commas(spark):
    actual = evaluate(
        spark, lambda line: text.split_fields(line, 3), ['"a,b","c",d,e', "a,"]
    )
    assert actual == [["a", "b", "c", "d,e"], ["a", ""]]


def test_csv_line_writes_null_as_empty_field(spark):
    df = spark.createDataFrame(
        [(1, None, "a||b", 0.5)], "a INT, b INT, c STRING, d DOUBLE"
    )
    assert_rows(df.select(text.to_csv_line(df.columns)), [("1,,a||b,0.5",)])


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kolkata"])
def test_windows_ignore_session_time_zone(spark, zone):
    timestamps = [
        datetime(2025, 3, 30, 1, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 40),
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        labels = evaluate(
            spark,
            lambda timestamp: clock.format_window_label(clock.window_start(timestamp)),
            timestamps,
            "TIMESTAMP_NTZ",
        )
    assert labels == [
        "2025-03-30 01:40:00||2025-03-30 02:00:00",
        "1969-12-31 23:40:00||1970-01-01 00:00:00",
        None,
    ]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numeric.finite, values, "DOUBLE") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_sigmoid_saturates(spark):
    assert evaluate(spark, neural.sigmoid, [-1000.0, 0.0, 1000.0], "DOUBLE") == [
        0.0,
        0.5,
        1.0,
    ]


def test_dense_layer_uses_first_weight_as_bias(spark):
    df = spark.createDataFrame([(1.0, 0.5)], "a DOUBLE, b DOUBLE")
    outputs = neural.dense_layer(["a", "b"], [[0.1, 0.2, -0.3], [1e-5, 0, 2]], "tanh")
    assert_rows(
        df.select(F.array(*outputs)), [([math.tanh(0.15), math.tanh(1.00001)],)]
    )


def test_error_metrics(spark):
    df = spark.createDataFrame(
        [(10, 11.0), (20, 15.0), (0, 3.0)], "label INT, guess DOUBLE"
    )
    metrics = df.agg(numeric.half_mse("label", "guess"), numeric.mape("label", "guess"))
    assert_rows(metrics, [(35 / 6, 0.175)])

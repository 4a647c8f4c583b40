import math
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.operators import boxplots, ranking, scaling
from flowcast.operators.batches import split_into_range_batches
from flowcast.operators.counting import count_by_window
from flowcast.operators.joins import join_weather
from flowcast.operators.lookup import join_lookup
from flowcast.operators.repair import impute_sentinel
from flowcast.plans.features import build_features
from flowcast.queries import counts, weather
from flowcast.schemas import WIND_SENTINEL, PROFILED_MEASURES, TABLE_SCHEMAS
from flowcast.sources.tables import create_small_dataframe
from tests.support import assert_rows, get_executed_plan, run_sql

MISSING_WIND = WIND_SENTINEL


@pytest.fixture(params=["whole groups", "groups cut into blocks"])
def either_way(request):
    if request.param != "whole groups":
        request.getfixturevalue("tiny_blocks")


def numbered(spark, values, data_type="DOUBLE"):
    rows = [(1, index, value) for index, value in enumerate(values)]
    return create_small_dataframe(spark, rows, f"key INT, at INT, value {data_type}")


def in_order(df, column="value"):
    return [row[column] for row in df.orderBy("at").collect()]


def test_windows_are_half_open_and_count_duplicates(spark):
    times = [(0, 0, 0), (0, 19, 59), (0, 19, 59), (0, 20, 0), (23, 59, 59)]
    timestamps = [None, *(datetime(2025, 3, 1, *time) for time in times)]
    events_df = numbered(spark, timestamps, "TIMESTAMP_NTZ")
    assert_rows(
        count_by_window(events_df, "value", ["key"]),
        [
            (1, datetime(2025, 3, 1, 0, 0), datetime(2025, 3, 1, 0, 20), 3),
            (1, datetime(2025, 3, 1, 0, 20), datetime(2025, 3, 1, 0, 40), 1),
            (1, datetime(2025, 3, 1, 23, 40), datetime(2025, 3, 2, 0, 0), 1),
        ],
    )


@pytest.mark.parametrize(
    ("given", "repaired"),
    [
        ([10, MISSING_WIND, 30, 350, MISSING_WIND, 10], [10, 20, 30, 350, 180, 10]),
        (
            [10, MISSING_WIND, None, math.nan, MISSING_WIND, 40],
            [10, 25, None, None, 25, 40],
        ),
        ([MISSING_WIND, MISSING_WIND, 20, MISSING_WIND, MISSING_WIND], [20] * 5),
        ([MISSING_WIND] * 5, [None] * 5),
    ],
)
def test_sentinels_are_imputed_from_nearest_valid_neighbours(
    spark, either_way, given, repaired
):
    assert (
        in_order(impute_sentinel(numbered(spark, given), "value", ["at"], ["key"]))
        == repaired
    )


@pytest.mark.parametrize("span", [1, 3, 5])
def test_weather_join_ranges_overlap_but_do_not_cross_midnight(spark, span):
    hours = [-1, 0, 6, 7, 23, 24, 2**31 - 1, None]
    observations = [(1, date(2025, 3, 30), hour) for hour in hours]
    starts = [
        datetime(2025, 3, day, hour, 40) for day in (29, 30, 31) for hour in range(24)
    ]
    joined_df = join_weather(
        create_small_dataframe(
            spark,
            [(1, start) for start in starts],
            "area_id INT, window_start TIMESTAMP_NTZ",
        ),
        create_small_dataframe(
            spark, observations, "area_id INT, obs_date DATE, obs_hour INT"
        ),
        span,
    )
    expected = [
        (start, hour)
        for start in starts
        for hour in hours[:-1]
        if start.day == 30 and 0 <= start.hour - hour < span
    ]
    assert_rows(joined_df.select("window_start", "obs_hour"), expected)


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        ("series", [(3, 2, 1), (4, 3, 2), (7, 6, 5), (8, 7, 6)]),
        ("global", [(4, 3, 2), (5, 4, 3), (6, 5, 4), (7, 6, 5), (8, 7, 6)]),
    ],
)
def test_lags_are_partitioned_by_series_unless_scope_is_global(spark, scope, expected):
    windows = [
        datetime(2025, 3, day, 0, minute) for day in (1, 2) for minute in (0, 20)
    ]
    volumes = [(i, 1, 1, windows[i % 4], i // 4, i + 1) for i in range(8)]
    constant_weather = [(day, 1, date(2025, 3, day), 0, *[5.0] * 7) for day in (1, 2)]
    features_df, bounds = build_features(
        create_small_dataframe(spark, volumes, TABLE_SCHEMAS["volumes"]),
        create_small_dataframe(spark, constant_weather, TABLE_SCHEMAS["weather"]),
        scope=scope,
    )
    columns = ["volume", "volume_prev_window", "volume_prev_slot"]
    unscaled_cols = [
        F.rint(bounds["volume"].unscale(name)).cast("int") for name in columns
    ]
    assert_rows(features_df.select(*unscaled_cols), expected)
    assert_rows(features_df.select("precipitation").distinct(), [(0.0,)])


def test_ties_get_average_rank(spark, either_way):
    df = numbered(spark, [*"aaabcc", None], "STRING")
    ranked_df = ranking.add_average_rank(df, "value", "rank", ["key"])
    assert in_order(ranked_df, "rank") == [2, 2, 2, 4, 5.5, 5.5, None]


def test_discrete_quantile_is_exact_at_boundary(spark, either_way):
    df = numbered(spark, range(1, 31), "INT")
    quantile_df = ranking.discrete_quantile(
        df, "value", ["key"], Fraction(9, 10), "level"
    )
    assert_rows(quantile_df, [(1, 27)])


def test_box_plot_stats_and_outliers(spark, either_way):
    df = numbered(spark, [1, 2, 3, 4, 5, 6, 7, 100])
    stats_df = boxplots.box_stats(df, "value", ["key"])
    assert_rows(stats_df, [(1, 8, 2.75, 4.5, 6.25, 1.0, 7.0, 1)])
    outliers_df = boxplots.box_outliers(df, "value", ["key"])
    assert_rows(
        outliers_df.select("value", "fence_low", "fence_high"), [(100.0, -2.5, 11.5)]
    )


def assert_approx_quantiles(quantiles, values, probabilities):
    values = np.sort(values)
    assert list(quantiles) == sorted(quantiles)
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        ranks = np.flatnonzero(values == quantile) + 1
        assert (
            np.abs(ranks - probability * len(values)).min() <= 0.001 * len(values) + 1
        )


def test_approx_weather_quartiles_are_within_rank_error_bound(spark, medium_dir):
    table = run_sql(medium_dir, "FROM weather").to_pandas()
    rows = weather.weather_quartiles_approx(spark, medium_dir).collect()
    assert {row.measure for row in rows} == set(PROFILED_MEASURES)
    for row in rows:
        values = table[row.measure][np.isfinite(table[row.measure])]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_approx_quantiles((row.q1, row.median, row.q3), values, (0.25, 0.5, 0.75))


def test_approx_volume_quantiles_are_within_rank_error_bound(spark, medium_dir):
    table = run_sql(
        medium_dir, "SELECT direction, hour(window_start) AS hour, volume FROM volumes"
    )
    groups = table.to_pandas().dropna().groupby(["direction", "hour"]).volume
    rows = counts.volume_quantiles_approx(spark, medium_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups.get_group((row.direction, row.hour_of_day))
        assert row.n == len(values)
        assert_approx_quantiles((row.p50, row.p90, row.p99), values, (0.5, 0.9, 0.99))


@pytest.mark.parametrize(
    ("fitted_on", "given", "scaled"),
    [
        ([10, 50, math.inf], [10, 20, 60, None, math.nan], [0, 0.25, 1.25, None, None]),
        ([7, 7], [7, 9, None], [0, 0, None]),
        ([None, math.nan], [7], [None]),
    ],
)
def test_saved_bounds_scale_new_data_without_clipping(
    spark, tmp_path, fitted_on, given, scaled
):
    scaling.fit_minmax_bounds(numbered(spark, fitted_on), ["value"]).save(
        spark, f"{tmp_path}/bounds"
    )
    bounds = scaling.Bounds.load(spark, f"{tmp_path}/bounds")
    assert in_order(scaling.minmax_scale(numbered(spark, given), bounds)) == scaled


def test_unscaling_inverts_scaling(spark):
    df = numbered(spark, [-3.5, 0.1, 1013.2])
    bounds = scaling.fit_minmax_bounds(df, ["value"])
    restored_df = scaling.minmax_unscale(scaling.minmax_scale(df, bounds), bounds)
    assert in_order(restored_df) == pytest.approx([-3.5, 0.1, 1013.2])


def test_small_lookup_is_broadcast_and_null_keys_match(spark):
    df = numbered(spark, [None, None, 2.0])
    joined_df = join_lookup(df, df.groupBy("value").count(), ["value"])
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert in_order(joined_df, "count") == [2, 2, 1]


def test_large_lookup_uses_sort_merge_join(spark, no_broadcast):
    df = numbered(spark, [None, None, 2.0])
    joined_df = join_lookup(df, df.groupBy("value").count(), ["value"], max_rows=2)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert in_order(joined_df, "count") == [2, 2, 1]


def test_range_batches_cover_full_bigint_range(spark):
    values = [-(2**63), -1, 0, 5, 2**63 - 1]
    batches = split_into_range_batches(numbered(spark, values, "BIGINT"), "value", 3)
    assert [*map(in_order, batches.values())] == [values[:1], values[1:4], values[4:]]

"""Tests that each query with a reference SQL implementation returns the same result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flowcast.operators.ordered import MIN_BLOCK_SETTING
from flowcast.queries import (
    counts,
    counts_sql,
    features,
    features_sql,
    files,
    files_sql,
    incremental,
    incremental_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    weather,
    weather_sql,
)
from tests.support import assert_matches_sql, settings

EXPECTED_SQL = {
    files.read_passage_files: files_sql.PASSAGES,
    files.read_volume_files: files_sql.VOLUMES,
    files.read_weather_files: files_sql.WEATHER,
    files.read_feature_files: files_sql.EXAMPLES,
    files.input_file_audit: files_sql.FILE_AUDIT,
    files.count_passage_files: files_sql.COUNT_FILES,
    files.profile_weather_files: files_sql.WEATHER_PROFILE,
    files.build_feature_files: files_sql.MATRICES,
    files.write_volume_files: files_sql.VOLUME_FILE_LINES,
    files.write_joined_table: files_sql.JOINED_TABLE,
    counts.count_by_window: counts_sql.WINDOW_COUNTS,
    counts.fill_empty_windows: counts_sql.FILLED_WINDOWS,
    counts.rush_hour_peaks: counts_sql.RUSH_HOUR_PEAKS,
    counts.entry_exit_balance: counts_sql.ENTRY_EXIT_BALANCE,
    counts.window_ordinal: counts_sql.WINDOW_ORDINALS,
    counts.volume_outliers: counts_sql.VOLUME_OUTLIERS,
    counts.slot_profile: counts_sql.SLOT_PROFILE,
    counts.lag_previous_window: counts_sql.PREVIOUS_WINDOW,
    counts.lag_previous_window_global: counts_sql.PREVIOUS_WINDOW_GLOBAL,
    counts.lag_same_slot: counts_sql.SAME_SLOT,
    counts.lag_same_slot_global: counts_sql.SAME_SLOT_GLOBAL,
    counts.stale_lag_report: counts_sql.STALE_LAGS,
    counts.volume_autocorrelation: counts_sql.AUTOCORRELATION,
    weather.weather_box_stats: weather_sql.AREA_BOX_STATS,
    weather.weather_outliers: weather_sql.AREA_OUTLIERS,
    weather.weather_date_rank: weather_sql.DATE_RANKS,
    weather.repair_wind_direction: weather_sql.REPAIRED_WIND,
    weather.wind_repair_report: weather_sql.WIND_REPAIR_REPORT,
    weather.join_weather: weather_sql.COUNTS_WITH_WEATHER,
    weather.weather_join_coverage: weather_sql.JOIN_COVERAGE,
    weather.rain_effect: weather_sql.RAIN_EFFECT,
    features.minmax_bounds: features_sql.BOUNDS,
    features.minmax_scale: features_sql.SCALED_VALUES,
    features.build_features: features_sql.TRAINING_EXAMPLES,
    features.build_test_features: features_sql.TEST_EXAMPLES,
    features.passages_to_features: features_sql.PASSAGE_EXAMPLES,
    features.range_drift: features_sql.RANGE_DRIFT,
    features.feature_correlations: features_sql.CORRELATIONS,
    scoring.predict_mlp: scoring_sql.PREDICTIONS,
    scoring.neuron_activity: scoring_sql.NEURON_ACTIVITY,
    scoring.input_response_curves: scoring_sql.RESPONSE_CURVES,
    scoring.model_errors: scoring_sql.ERRORS_BY_GATE,
    scoring.score_feature_files: scoring_sql.MATRIX_ERRORS,
    scoring.score_test_set: scoring_sql.TEST_ERRORS,
    scoring.forecast_vehicle_counts: scoring_sql.VEHICLE_FORECASTS,
    scoring.forecast_errors_by_series_hour: scoring_sql.ERRORS_BY_SERIES_HOUR,
    scoring.forecast_intervals: scoring_sql.FORECAST_INTERVALS,
    scoring.forecast_rush_alerts: scoring_sql.RUSH_ALERTS,
    scoring.forecast_next_hours: scoring_sql.NEXT_HOURS,
    scoring.forecast_errors_by_step: scoring_sql.ERRORS_BY_STEP,
    scoring.naive_forecast_errors: scoring_sql.NAIVE_ERRORS,
    incremental.merge_late_passages: incremental_sql.MERGED_COUNTS,
    incremental.upsert_volume_counts: incremental_sql.LATEST_COUNTS,
    incremental.append_new_features: incremental_sql.APPENDED_EXAMPLES,
    streams.stream_window_counts: counts_sql.WINDOW_COUNTS,
    streams.stream_late_passages: streams_sql.LATE_PASSAGES,
    streams.stream_rolling_hour: streams_sql.ROLLING_HOURS,
    streams.stream_passage_files: streams_sql.LOADED_PASSAGES,
    streams.stream_join_weather: streams_sql.JOINED_FEEDS,
    streams.stream_wind_repair: streams_sql.WIND_REPAIRS,
    streams.stream_lag_features: streams_sql.CURRENT_LAGS,
    streams.stream_scoring: streams_sql.RUNNING_ERRORS,
    streams.stream_next_window_forecast: streams_sql.NEXT_WINDOW,
}

# Spark settings by dataset fixture name. Hot keys in the dirty dataset are split into blocks.
SETTINGS_BY_DATASET = {
    "small_dir": {},
    "awkward_dir": {MIN_BLOCK_SETTING: "2"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(folder)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    queries = [case["query"] for case in cases if case["folder"] == folder]

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with settings(spark, SETTINGS_BY_DATASET[folder]), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, folder, results, query):
    result = results[query].result()
    assert result.num_rows or folder == "empty_dir"
    assert_matches_sql(result, request.getfixturevalue(folder), EXPECTED_SQL[query])

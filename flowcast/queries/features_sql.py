"""DuckDB SQL equivalents of the ``features`` queries."""

from itertools import combinations

from flowcast import schemas
from flowcast.queries.counts_sql import KNOWN_SERIES, SERIES, SLOT, WINDOW_COUNTS
from flowcast.queries.weather_sql import (
    BAND_JOIN_CONDITION,
    MEASURES,
    repaired_wind_query,
)

PAIR_KEYS = f"count_id, obs_id, {SERIES}, window_start"
PAIR_ORDER = "window_start, count_id, obs_id"
EXAMPLE_SELECT_LIST = (
    f"{PAIR_KEYS}, {MEASURES}, volume_prev_window, volume_prev_slot, volume"
)
COMPLETE_PAIR = " AND ".join(
    [KNOWN_SERIES, *(f"{col} IS NOT NULL" for col in schemas.SCALED_COLUMNS)]
)
FINITE_INPUTS = " AND ".join(f"isfinite({col})" for col in schemas.INPUTS)


def clean_weather_query(weather: str) -> str:
    """Select dated observations, imputing wind direction and nulling non-finite measures."""
    other_measures = [col for col in schemas.MEASURES if col != "wind_direction"]
    return f"""
SELECT obs_id, area_id, obs_date, obs_hour, wind_after AS wind_direction,
       {", ".join(f"CASE WHEN isfinite({col}) THEN {col} END AS {col}" for col in other_measures)}
FROM ({repaired_wind_query(weather)})
"""


def weather_join_query(counts: str, weather: str) -> str:
    return f"""
SELECT count_id, obs_id, c.area_id, tollgate_id, direction, window_start, volume, {MEASURES}
FROM {counts} c JOIN ({clean_weather_query(weather)}) o ON {BAND_JOIN_CONDITION}
"""


def minmax_bounds_query(pairs: str) -> str:
    """Select one row with ``low_<col>`` and ``high_<col>`` for each scaled column."""
    bound_exprs = [
        f"min({col})::DOUBLE AS low_{col}, max({col})::DOUBLE AS high_{col}"
        for col in schemas.SCALED_COLUMNS
    ]
    return f"SELECT {', '.join(bound_exprs)} FROM ({pairs})"


def scale(value: str, col: str) -> str:
    """Min-max scale ``value`` using the bounds of ``col`` from ``minmax_bounds_query``."""
    return f"""CASE WHEN high_{col} > low_{col} THEN ({value} - low_{col}) / (high_{col} - low_{col})
                    WHEN high_{col} = low_{col} AND {value} IS NOT NULL THEN 0 END"""


def scale_pairs_query(pairs: str, training_pairs: str) -> str:
    scaled_columns = ", ".join(
        f"{scale(f'p.{col}', col)} AS {col}" for col in schemas.SCALED_COLUMNS
    )
    return f"""
SELECT {PAIR_KEYS}, {scaled_columns}, p.volume AS vehicles, low_volume, high_volume
FROM ({pairs}) p, ({minmax_bounds_query(training_pairs)})
"""


def lag_features_query(scaled_pairs: str, order_by: str = PAIR_ORDER) -> str:
    """Add lag features partitioned by series and keep only complete examples."""
    return f"""
FROM (SELECT *,
             lag(volume) OVER (PARTITION BY {SERIES} ORDER BY {order_by}) AS volume_prev_window,
             lag(volume) OVER (PARTITION BY {SERIES}, {SLOT} ORDER BY {order_by}) AS volume_prev_slot
      FROM ({scaled_pairs}))
WHERE {COMPLETE_PAIR} AND volume_prev_window IS NOT NULL AND volume_prev_slot IS NOT NULL
"""


TRAINING_PAIRS = weather_join_query("volumes", "weather")
TEST_PAIRS = weather_join_query("test_volumes", "test_weather")
PASSAGE_PAIRS = weather_join_query(
    f"(SELECT *, 0 AS count_id FROM ({WINDOW_COUNTS}))", "weather"
)
SCALED_TRAINING_PAIRS = scale_pairs_query(TRAINING_PAIRS, TRAINING_PAIRS)
SCALED_TEST_PAIRS = scale_pairs_query(TEST_PAIRS, TRAINING_PAIRS)

BOUNDS = f"WITH pairs AS MATERIALIZED ({TRAINING_PAIRS})" + " UNION ALL ".join(
    f"""
SELECT '{col}' AS column_name, count({col}) AS n,
       min({col})::DOUBLE AS min_value, max({col})::DOUBLE AS max_value FROM pairs"""
    for col in schemas.SCALED_COLUMNS
)

SCALED_VALUES = (
    f"SELECT count_id, obs_id, volume, {MEASURES} FROM ({SCALED_TRAINING_PAIRS})"
)
TRAINING_EXAMPLES = (
    f"SELECT {EXAMPLE_SELECT_LIST} FROM ({lag_features_query(SCALED_TRAINING_PAIRS)})"
)
TEST_EXAMPLES = (
    f"SELECT {EXAMPLE_SELECT_LIST} FROM ({lag_features_query(SCALED_TEST_PAIRS)})"
)

PASSAGE_EXAMPLES = f"""
SELECT * EXCLUDE (count_id)
FROM (SELECT {EXAMPLE_SELECT_LIST} FROM ({lag_features_query(scale_pairs_query(PASSAGE_PAIRS, PASSAGE_PAIRS))}))
"""

RANGE_DRIFT = f"""
SELECT column_name, min_value AS train_min, max_value AS train_max,
       min(x) AS test_min, max(x) AS test_max, count(x) AS n,
       count(*) FILTER (x < min_value) AS n_below, count(*) FILTER (x > max_value) AS n_above
FROM ({BOUNDS}) LEFT JOIN (
    FROM (SELECT volume::DOUBLE AS volume, {MEASURES} FROM ({TEST_PAIRS}))
    UNPIVOT (x FOR column_name IN (volume, {MEASURES}))) USING (column_name)
GROUP BY ALL
"""

CORRELATIONS = f"""
WITH examples AS MATERIALIZED (FROM feature_rows WHERE {FINITE_INPUTS} AND isfinite(volume))
""" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM examples""" for a, b in combinations(schemas.EXAMPLE_COLUMNS, 2)
)

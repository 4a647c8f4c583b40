"""DuckDB SQL batch queries that reproduce the final results of the ``streams`` queries."""

from flowcast.queries import files_sql, scoring_sql
from flowcast.queries.counts_sql import (
    KNOWN_SERIES,
    PASSAGE_WINDOW,
    SERIES,
    SLOT,
    WINDOW_COUNTS,
)
from flowcast.queries.features_sql import scale
from flowcast.queries.weather_sql import COUNTS_WITH_WEATHER, VALID_WIND

LATE_PASSAGES = f"""
SELECT {SERIES}, window_start,
       count(*) FILTER (received_at < window_start + INTERVAL 40 MINUTE) AS n_on_time,
       count(*) FILTER (received_at >= window_start + INTERVAL 40 MINUTE) AS n_late
FROM (SELECT *, {PASSAGE_WINDOW} AS window_start FROM passages WHERE pass_time IS NOT NULL)
GROUP BY ALL
"""

ROLLING_HOURS = f"""
SELECT area_id, tollgate_id, span_start, count(*) AS volume,
       count(*) FILTER (direction = 0) AS n_entries, count(*) FILTER (direction = 1) AS n_exits
FROM (SELECT *, {PASSAGE_WINDOW} - to_minutes(unnest([0, 20, 40])) AS span_start
      FROM passages WHERE pass_time IS NOT NULL AND tollgate_id IS NOT NULL)
GROUP BY ALL
"""

LOADED_PASSAGES = f"""
SELECT area_id, pass_time::DATE AS pass_date, count(*) AS n, count(DISTINCT file_name) AS n_files,
       min(pass_time) AS first_pass, max(pass_time) AS last_pass
FROM ({files_sql.PASSAGES}) JOIN passage_lines USING (line_id, area_id) GROUP BY ALL
"""

JOINED_FEEDS = f"SELECT * EXCLUDE (obs_hour) FROM ({COUNTS_WITH_WEATHER})"

WIND_REPAIRS = f"""
SELECT obs_id, area_id, prev_direction, next_direction,
       coalesce((prev_direction + next_direction) / 2, prev_direction, next_direction)
           AS wind_direction
FROM (SELECT *, lag({VALID_WIND} IGNORE NULLS) OVER delivered AS prev_direction,
                lead({VALID_WIND} IGNORE NULLS) OVER delivered AS next_direction
      FROM weather WINDOW delivered AS (PARTITION BY area_id ORDER BY obs_id)) o
WHERE o.wind_direction = 999017
"""

CURRENT_LAGS = f"""
SELECT count_id, {SERIES}, window_start, volume,
       lag(volume) OVER (
           PARTITION BY {SERIES} ORDER BY window_start, count_id) AS volume_prev_window,
       lag(volume) OVER (
           PARTITION BY {SERIES}, {SLOT} ORDER BY window_start, count_id) AS volume_prev_slot
FROM volumes WHERE {KNOWN_SERIES} AND window_start IS NOT NULL
"""

RUNNING_ERRORS = f"""
SELECT model_name, count(*) AS n_scored, count(label) AS n_labelled,
       {scoring_sql.half_mse("label", "prediction")} AS half_mse,
       {scoring_sql.mape("label", "prediction")} AS mape
FROM (SELECT *, CASE WHEN isfinite(volume) THEN volume END AS label
      FROM ({scoring_sql.SCORED_EXAMPLES}))
GROUP BY ALL
"""

NEXT_WINDOW = f"""
WITH counts AS (FROM ({WINDOW_COUNTS}) WHERE {KNOWN_SERIES}),
slots AS (
    SELECT {SERIES}, window_start::TIME AS slot, arg_max(volume, window_start) AS slot_volume
    FROM counts GROUP BY ALL
),
ends AS (
    SELECT {SERIES}, max(window_start) + INTERVAL 20 MINUTE AS target,
           arg_max(volume, window_start) AS last_volume
    FROM counts GROUP BY ALL
),
ready AS (
    SELECT *, target::TIME AS slot, {scale("last_volume", "volume")} AS prediction
    FROM ends JOIN ({scoring_sql.SCALED_OBSERVATIONS}) USING (area_id)
    WHERE obs_date + to_hours(obs_hour) <= target
    QUALIFY row_number() OVER (
        PARTITION BY {SERIES} ORDER BY obs_date DESC, obs_hour DESC, obs_id DESC) = 1
)
SELECT model_name, {SERIES}, target AS window_start, {scoring_sql.FORECAST} AS forecast
FROM (SELECT * REPLACE ({scoring_sql.predict(scoring_sql.NEXT_INPUTS)} AS prediction)
      FROM {scoring_sql.USABLE_NETWORKS}, (ready LEFT JOIN slots USING ({SERIES}, slot)))
"""

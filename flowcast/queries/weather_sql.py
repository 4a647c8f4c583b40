"""DuckDB SQL equivalents of the ``weather`` queries."""

MEASURES = "precipitation, pressure, sea_pressure, rel_humidity, wind_direction, wind_speed, temperature"
PROFILED = (
    "pressure, sea_pressure, wind_direction, wind_speed, temperature, rel_humidity"
)
VALID_WIND = (
    "if(isfinite(wind_direction) AND wind_direction <> 999017, wind_direction, NULL)"
)

# Expects the aliases ``c`` for counts and ``o`` for observations.
BAND_JOIN_CONDITION = """c.area_id = o.area_id AND o.obs_date = c.window_start::DATE
    AND hour(c.window_start) - o.obs_hour IN (0, 1, 2)"""


def repaired_wind_query(weather_table: str) -> str:
    """Build SQL adding the imputed direction ``wind_after`` to rows with a date and hour."""
    return f"""
SELECT * EXCLUDE (valid, earlier, later),
       CASE WHEN wind_direction = 999017 THEN coalesce((earlier + later) / 2, earlier, later)
            ELSE valid END AS wind_after
FROM (SELECT *, lag(valid IGNORE NULLS) OVER in_time AS earlier,
                lead(valid IGNORE NULLS) OVER in_time AS later
      FROM (SELECT *, {VALID_WIND} AS valid FROM {weather_table}
            WHERE obs_date IS NOT NULL AND obs_hour IS NOT NULL)
      WINDOW in_time AS (PARTITION BY area_id ORDER BY obs_date, obs_hour, obs_id))
"""


def outlier_side_query(weather_table: str, group_key: str, measures: str) -> str:
    """Build SQL returning each finite reading with its group's quartiles and its outlier side."""
    return f"""
SELECT *, CASE WHEN reading < q[1] - 1.5 * (q[3] - q[1]) - 1e-9 THEN 'low'
               WHEN reading > q[3] + 1.5 * (q[3] - q[1]) + 1e-9 THEN 'high' END AS side
FROM (SELECT *, quantile_cont(reading, [0.25, 0.5, 0.75]) OVER (PARTITION BY {group_key}, measure) AS q
      FROM {weather_table} UNPIVOT (reading FOR measure IN ({measures})) WHERE isfinite(reading))
"""


def box_stats_query(weather_table: str, group_key: str, measures: str) -> str:
    return f"""
SELECT {group_key}, measure, count(*) AS n, min(q[1]) AS q1, min(q[2]) AS median, min(q[3]) AS q3,
       min(reading) FILTER (side IS NULL) AS whisker_low,
       max(reading) FILTER (side IS NULL) AS whisker_high, count(side) AS n_outliers
FROM ({outlier_side_query(weather_table, group_key, measures)}) GROUP BY ALL
"""


AREA_BOX_STATS = box_stats_query("weather", "area_id", PROFILED)

AREA_OUTLIERS = f"""
SELECT obs_id, area_id, measure, reading, side
FROM ({outlier_side_query("weather", "area_id", PROFILED)}) WHERE side IS NOT NULL
"""

DATE_RANKS = """
SELECT obs_id, obs_date,
       CASE WHEN obs_date IS NOT NULL THEN rank() OVER (ORDER BY obs_date NULLS LAST)
            + (count(*) OVER (PARTITION BY obs_date) - 1) / 2 END AS date_rank
FROM weather
"""

REPAIRED_WIND = f"""
SELECT obs_id, area_id, obs_date, obs_hour, wind_after AS wind_direction,
       coalesce(o.wind_direction = 999017, false) AS was_sentinel
FROM ({repaired_wind_query("weather")}) o
"""

WIND_REPAIR_REPORT = f"""
SELECT obs_id, area_id,
       rank() OVER (PARTITION BY area_id ORDER BY obs_date)
           + (count(*) OVER (PARTITION BY area_id, obs_date) - 1) / 2 AS date_rank,
       CASE WHEN isfinite(wind_direction) THEN wind_direction END AS wind_before, wind_after,
       coalesce(wind_direction = 999017 AND wind_after IS NOT NULL, false) AS repaired
FROM ({repaired_wind_query("weather")})
"""

COUNTS_WITH_WEATHER = f"""
SELECT count_id, obs_id, c.area_id, tollgate_id, direction, window_start, volume, obs_hour,
       {MEASURES}
FROM volumes c JOIN weather o ON {BAND_JOIN_CONDITION}
"""

JOIN_COVERAGE = f"""
SELECT area_id, window_date, count(*) AS n_counts, count(*) FILTER (matches = 0) AS n_unmatched,
       count(*) FILTER (matches > 1) AS n_multiple, sum(matches)::BIGINT AS n_pairs
FROM (SELECT count_id, c.area_id, window_start::DATE AS window_date, count(obs_id) AS matches
      FROM volumes c LEFT JOIN weather o ON {BAND_JOIN_CONDITION}
      WHERE window_start IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

RAIN_EFFECT = f"""
SELECT *, mean_wet / nullif(mean_dry, 0) AS wet_ratio
FROM (SELECT area_id, hour(window_start)::INT AS hour_of_day,
             count(*) FILTER (precipitation > 0) AS n_wet,
             count(*) FILTER (precipitation <= 0) AS n_dry,
             avg(volume) FILTER (precipitation > 0) AS mean_wet,
             avg(volume) FILTER (precipitation <= 0) AS mean_dry
      FROM ({COUNTS_WITH_WEATHER}) WHERE volume IS NOT NULL AND isfinite(precipitation)
      GROUP BY ALL)
"""

"""DuckDB SQL reference implementations of the ``counts`` queries."""

SERIES = "area_id, tollgate_id, direction"
SERIES_ORDER = "area_id, tollgate_id NULLS FIRST, direction NULLS FIRST"
KNOWN_SERIES = "tollgate_id IS NOT NULL AND direction IS NOT NULL"
COMPLETE_COUNT = f"{KNOWN_SERIES} AND window_start IS NOT NULL AND volume IS NOT NULL"
SLOT = "hour(window_start), minute(window_start)"
PASSAGE_WINDOW = "time_bucket(INTERVAL 20 MINUTE, pass_time)"

WINDOW_COUNTS = f"""
SELECT {SERIES}, {PASSAGE_WINDOW} AS window_start,
       {PASSAGE_WINDOW} + INTERVAL 20 MINUTE AS window_end, count(*) AS volume
FROM passages WHERE pass_time IS NOT NULL GROUP BY ALL
"""

FILLED_WINDOWS = f"""
WITH counts AS (FROM ({WINDOW_COUNTS}) WHERE {KNOWN_SERIES}),
days AS (SELECT DISTINCT {SERIES}, window_start::DATE::TIMESTAMP AS midnight FROM counts),
grid AS (SELECT {SERIES}, midnight + to_minutes(20 * unnest(range(72))) AS window_start FROM days)
SELECT {SERIES}, window_start, coalesce(volume, 0) AS volume
FROM grid LEFT JOIN counts USING ({SERIES}, window_start)
"""

RUSH_HOUR_PEAKS = f"""
WITH spans AS (
    SELECT {SERIES}, window_start::DATE AS pass_date, window_start AS peak_start,
           (sum(volume) OVER (one_day ORDER BY window_start
                              ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING))::BIGINT AS peak_volume,
           (sum(volume) OVER one_day)::BIGINT AS day_volume
    FROM ({FILLED_WINDOWS})
    WINDOW one_day AS (PARTITION BY {SERIES}, window_start::DATE)
)
SELECT *, peak_volume / day_volume AS peak_share
FROM spans WHERE peak_start::TIME <= TIME '23:00:00'
QUALIFY row_number() OVER (
    PARTITION BY {SERIES}, pass_date ORDER BY peak_volume DESC, peak_start) = 1
"""

ENTRY_EXIT_BALANCE = f"""
SELECT *, (sum(n_entries - n_exits) OVER (
    PARTITION BY area_id, window_start::DATE ORDER BY window_start))::BIGINT AS day_balance
FROM (SELECT area_id, {PASSAGE_WINDOW} AS window_start,
             count(*) FILTER (direction = 0) AS n_entries,
             count(*) FILTER (direction = 1) AS n_exits
      FROM passages WHERE pass_time IS NOT NULL AND direction IN (0, 1) GROUP BY ALL)
"""

WINDOW_ORDINALS = """
SELECT count_id, window_start, dense_rank() OVER (ORDER BY window_start) AS window_no
FROM volumes WHERE window_start IS NOT NULL
"""

VOLUME_OUTLIERS = f"""
WITH boxes AS (
    SELECT *, quantile_cont(volume, 0.25) OVER same_hour AS q1,
              quantile_cont(volume, 0.75) OVER same_hour AS q3
    FROM volumes WHERE {COMPLETE_COUNT}
    WINDOW same_hour AS (PARTITION BY {SERIES}, hour(window_start))
)
SELECT count_id, {SERIES}, window_start, volume,
       q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM boxes WHERE volume < fence_low OR volume > fence_high
"""

SLOT_PROFILE = f"""
SELECT {SERIES}, isodow(window_start) >= 6 AS is_weekend,
       ((hour(window_start) * 60 + minute(window_start)) // 20)::INT AS slot,
       count(*) AS n, avg(volume) AS mean_volume, max(volume) AS max_volume
FROM volumes WHERE {COMPLETE_COUNT} GROUP BY ALL
"""


def _lag_query(alias: str, partition_clause: str) -> str:
    return f"""
SELECT count_id, {SERIES}, window_start, volume,
       lag(volume) OVER ({partition_clause} ORDER BY {SERIES_ORDER}, window_start, count_id) AS {alias}
FROM volumes WHERE window_start IS NOT NULL
"""


PREVIOUS_WINDOW = _lag_query("volume_prev_window", f"PARTITION BY {SERIES}")
PREVIOUS_WINDOW_GLOBAL = _lag_query("volume_prev_window", "")
SAME_SLOT = _lag_query("volume_prev_slot", f"PARTITION BY {SERIES}, {SLOT}")
SAME_SLOT_GLOBAL = _lag_query("volume_prev_slot", f"PARTITION BY {SLOT}")

STALE_LAGS = f"""
WITH steps AS (
    SELECT {SERIES},
           epoch(window_start - lag(window_start) OVER (
               PARTITION BY {SERIES} ORDER BY window_start)) AS step,
           epoch(window_start - lag(window_start) OVER (
               PARTITION BY {SERIES}, {SLOT} ORDER BY window_start)) AS slot_step
    FROM volumes WHERE {KNOWN_SERIES} AND window_start IS NOT NULL
)
SELECT {SERIES}, count(*) AS n, count(*) FILTER (step = 0) AS n_repeated,
       count(*) FILTER (step > 20 * 60) AS n_stale_window,
       count(*) FILTER (slot_step > 24 * 60 * 60) AS n_stale_slot,
       floor(max(step) / 60)::BIGINT AS longest_step_minutes
FROM steps GROUP BY ALL
"""

AUTOCORRELATION = f"""
WITH kept AS MATERIALIZED (
    FROM volumes WHERE {COMPLETE_COUNT}
    QUALIFY count_id = max(count_id) OVER (PARTITION BY {SERIES}, window_start)
),
pairs AS (
    SELECT {SERIES}, lag_windows::INT AS lag_windows, volume AS earlier, later
    FROM kept JOIN (
        SELECT {SERIES}, lag_windows, volume AS later,
               window_start - to_minutes(20 * lag_windows) AS window_start
        FROM kept, range(1, 505) lags(lag_windows)
    ) USING ({SERIES}, window_start)
)
SELECT {SERIES}, lag_windows, count(*) AS n,
       CASE WHEN min(earlier) < max(earlier) AND min(later) < max(later)
            THEN if(abs(corr(earlier, later)) <= 1e-9, 0, corr(earlier, later)) END AS correlation
FROM pairs GROUP BY ALL
"""

"""DuckDB SQL equivalents of the ``files`` queries."""

from flowcast.queries import features_sql
from flowcast.queries.counts_sql import PASSAGE_WINDOW, SERIES_ORDER, SLOT
from flowcast.queries.weather_sql import (
    MEASURES,
    PROFILED,
    box_stats_query,
    repaired_wind_query,
)
from flowcast.schemas import FILE_MEASURES

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"

WINDOW_LABEL = f"""strftime(window_start, '{TIME_FORMAT}') || '||'
    || strftime(window_start + INTERVAL 20 MINUTE, '{TIME_FORMAT}')"""


def _split_fields(lines: str) -> str:
    """Split each line into trimmed fields, added as the list column ``f``."""
    return rf"""(SELECT *, list_transform(string_split(replace(line, '"', ''), ','),
        lambda x: regexp_replace(x, '^[\s\v]+|[\s\v]+$', '', 'g')) AS f FROM {lines})"""


def _parse_timestamp(text: str, fmt: str = TIME_FORMAT) -> str:
    """Parse a timestamp strictly, yielding NULL unless it round-trips to the same text."""
    parsed = f"try_strptime({text}, '{fmt}')"
    is_valid = f"strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def _parse_int(text: str, digits: int = 9) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,{digits}}}') THEN {text}::INT END"


def _number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN {text}::DOUBLE END"""


PASSAGES = f"""
SELECT line_id, area_id, {_parse_timestamp("f[1]")} AS pass_time,
       {_parse_int("f[2]")} AS tollgate_id, {_parse_int("f[3]")} AS direction
FROM {_split_fields("passage_lines")} WHERE line_no <> 1 AND len(f) >= 3 AND pass_time IS NOT NULL
"""

_LABEL_START = "left(if(starts_with(f[2], '['), f[2][2:], f[2]), 19)"

VOLUMES = f"""
SELECT line_id, area_id, is_test, {_parse_int("f[1]")} AS tollgate_id,
       {_parse_timestamp(_LABEL_START)} AS window_start,
       {_parse_int("f[3]")} AS direction, ({_parse_int("f[4]")})::BIGINT AS volume
FROM {_split_fields("volume_lines")} WHERE line_no <> 1 AND len(f) >= 4 AND window_start IS NOT NULL
"""

WEATHER = f"""
SELECT line_id, area_id, is_test, ({_parse_timestamp("f[1]", "%Y-%m-%d")})::DATE AS obs_date,
       {_parse_int("f[2]", digits=2)} AS obs_hour,
       {", ".join(f"{_number(f'f[{i}]')} AS {col}" for i, col in enumerate(FILE_MEASURES, start=3))}
FROM {_split_fields("weather_lines")}
WHERE line_no <> 1 AND len(f) >= 9 AND obs_date IS NOT NULL AND obs_hour <= 23
"""

EXAMPLES = f"""
SELECT line_id, numbers[:10] AS features, numbers[11] AS label
FROM (SELECT line_id, list_transform(f, lambda x: {_number("x")}) AS numbers
      FROM {_split_fields("feature_lines")})
WHERE len(numbers) = 11 AND list_count(numbers) = 11
"""


def _audit_query(
    lines: str, accepted: str, area: str = "l.area_id", header: str = "line_no = 1"
) -> str:
    return f"""
SELECT '{lines}' AS source, {area} AS area_id, file_name, count(*) AS n_lines,
       count(*) FILTER ({header}) AS n_header, count(a.line_id) AS n_accepted,
       count(*) FILTER (a.line_id IS NULL AND NOT ({header})) AS n_rejected,
       min(line_no) FILTER (a.line_id IS NULL AND NOT ({header})) AS first_rejected
FROM {lines} l LEFT JOIN ({accepted}) a ON a.line_id = l.line_id GROUP BY ALL
"""


FILE_AUDIT = " UNION ALL ".join(
    [
        _audit_query("passage_lines", PASSAGES),
        _audit_query("volume_lines", VOLUMES),
        _audit_query("weather_lines", WEATHER),
        _audit_query("feature_lines", EXAMPLES, area="NULL::BIGINT", header="false"),
    ]
)

COUNT_FILES = f"""
SELECT area_id, tollgate_id, {WINDOW_LABEL} AS time_window, direction, count(*) AS volume
FROM (SELECT *, {PASSAGE_WINDOW} AS window_start FROM ({PASSAGES})) GROUP BY ALL
"""


def _period_query(source_query: str, id_col: str, is_test: bool) -> str:
    return f"(SELECT * RENAME (line_id AS {id_col}) FROM ({source_query}) WHERE is_test = {is_test})"


def _profile_query(is_test: bool) -> str:
    imputed = repaired_wind_query(_period_query(WEATHER, "obs_id", is_test))
    renamed = (
        f"(SELECT * RENAME (wind_after AS wind_direction_repaired) FROM ({imputed}))"
    )
    return box_stats_query(renamed, "is_test", f"{PROFILED}, wind_direction_repaired")


def _matrix_query(is_test: bool) -> str:
    counts = _period_query(VOLUMES, "count_id", is_test)
    weather = _period_query(WEATHER, "obs_id", is_test)
    order_clause = f"ORDER BY {SERIES_ORDER}, {features_sql.PAIR_ORDER}"
    return f"""(
WITH pairs AS MATERIALIZED ({features_sql.weather_join_query(counts, weather)}),
first_lag AS (
    SELECT *, lag(volume) OVER ({order_clause}) AS volume_prev_window
    FROM ({features_sql.scale_pairs_query("FROM pairs", "FROM pairs")})
),
second_lag AS (
    SELECT *, lag(volume) OVER (PARTITION BY {SLOT} {order_clause}) AS volume_prev_slot
    FROM first_lag WHERE {features_sql.COMPLETE_PAIR} AND volume_prev_window IS NOT NULL
)
SELECT {is_test} AS is_test, {features_sql.EXAMPLE_SELECT_LIST}
FROM second_lag WHERE volume_prev_slot IS NOT NULL
)"""


WEATHER_PROFILE = (
    f"{_profile_query(is_test=False)} UNION ALL {_profile_query(is_test=True)}"
)
MATRICES = f"{_matrix_query(is_test=False)} UNION ALL {_matrix_query(is_test=True)}"

VOLUME_FILE_LINES = f"""
SELECT DISTINCT area_id, 1::BIGINT AS line_no, 'tollgate_id,time_window,direction,volume' AS line
FROM volumes WHERE window_start IS NOT NULL
UNION ALL
SELECT area_id,
       1 + row_number() OVER (PARTITION BY area_id ORDER BY
           window_start, tollgate_id NULLS FIRST, direction NULLS FIRST, count_id),
       concat(tollgate_id, ',', {WINDOW_LABEL}, ',', direction, ',', volume)
FROM volumes WHERE window_start IS NOT NULL
"""

JOINED_TABLE = f"""
SELECT count_id, obs_id, area_id, direction, {WINDOW_LABEL} AS time_window, tollgate_id, volume,
       window_start::DATE AS window_date, hour(window_start)::INT AS window_hour,
       minute(window_start)::INT AS window_minute, {MEASURES}
FROM ({features_sql.TRAINING_PAIRS})
"""

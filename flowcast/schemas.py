"""Column names, table schemas and constants for the tollgate data.

An *area* is a junction with its own tollgates and weather. A *series* is one tollgate and
direction within an area. A *window* is a 20-minute interval, and its *slot* is its time of day.
All timestamps are local wall-clock times without a time zone.
"""

WINDOW_MINUTES = 20
MINUTES_PER_DAY = 24 * 60
WINDOWS_PER_HOUR = 60 // WINDOW_MINUTES

# An observation covers its own hour and the next two.
WEATHER_BAND_HOURS = 3

# Sentinel value that weather stations report for a missing wind direction.
WIND_SENTINEL = 999017

ENTRY, EXIT = 0, 1

SERIES = ("area_id", "tollgate_id", "direction")
WINDOW_KEYS = (*SERIES, "window_start")

# SQL partition expression for stored tables of windowed data.
WINDOW_DATE = "date(window_start)"

# Weather measures in source file column order.
FILE_MEASURES = (
    "pressure",
    "sea_pressure",
    "wind_direction",
    "wind_speed",
    "temperature",
    "rel_humidity",
    "precipitation",
)

# Precipitation is mostly zero, so a box plot would flag any rainfall as an outlier.
PROFILED_MEASURES = tuple(name for name in FILE_MEASURES if name != "precipitation")

# Weather measures in model input order.
MEASURES = (
    "precipitation",
    "pressure",
    "sea_pressure",
    "rel_humidity",
    "wind_direction",
    "wind_speed",
    "temperature",
)

LABEL = "volume"
LAGS = ("volume_prev_window", "volume_prev_slot")
INPUTS = ("tollgate_id", *MEASURES, *LAGS)
EXAMPLE_COLUMNS = (*INPUTS, LABEL)
SCALED_COLUMNS = (LABEL, *MEASURES)


def double_columns_ddl(names: tuple[str, ...]) -> str:
    """Build a DDL schema string with one DOUBLE column per name."""
    return ", ".join(f"{name} DOUBLE" for name in names)


SERIES_SCHEMA = "area_id BIGINT, tollgate_id INT, direction INT"
WINDOW_SCHEMA = f"{SERIES_SCHEMA}, window_start TIMESTAMP_NTZ"

# Indexed by layer, then neuron. Each neuron holds its bias followed by one weight per input.
WEIGHTS_TYPE = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"

_VOLUMES_SCHEMA = (
    "count_id BIGINT, area_id BIGINT, tollgate_id INT, window_start TIMESTAMP_NTZ, "
    "direction INT, volume BIGINT"
)
_WEATHER_SCHEMA = f"obs_id BIGINT, area_id BIGINT, obs_date DATE, obs_hour INT, {double_columns_ddl(FILE_MEASURES)}"
_PERIOD_LINES_SCHEMA = "line_id BIGINT, area_id BIGINT, file_name STRING, is_test BOOLEAN, line_no BIGINT, line STRING"

TABLE_SCHEMAS = {
    "passages": (
        "area_id BIGINT, pass_time TIMESTAMP_NTZ, tollgate_id INT, direction INT, "
        "vehicle_class INT, remark STRING, received_at TIMESTAMP_NTZ"
    ),
    "volumes": _VOLUMES_SCHEMA,
    "test_volumes": _VOLUMES_SCHEMA,
    "weather": _WEATHER_SCHEMA,
    "test_weather": _WEATHER_SCHEMA,
    "feature_rows": f"example_id BIGINT, {double_columns_ddl(EXAMPLE_COLUMNS)}",
    "passage_lines": (
        "line_id BIGINT, area_id BIGINT, file_name STRING, line_no BIGINT, line STRING"
    ),
    "volume_lines": _PERIOD_LINES_SCHEMA,
    "weather_lines": _PERIOD_LINES_SCHEMA,
    "feature_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    "networks": f"model_name STRING, activation STRING, weights {WEIGHTS_TYPE}",
}

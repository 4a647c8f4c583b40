"""DuckDB SQL equivalents of the ``scoring`` queries."""

from flowcast import schemas
from flowcast.queries import features_sql, files_sql
from flowcast.queries.counts_sql import COMPLETE_COUNT, SERIES, SLOT
from flowcast.queries.features_sql import FINITE_INPUTS, PAIR_KEYS, scale

INPUTS = ", ".join(schemas.INPUTS)
FORECAST = "prediction * (high_volume - low_volume) + low_volume"

USABLE_NETWORKS = """(
FROM networks
WHERE activation IN ('logistic', 'tanh') AND len(weights[-1]) = 1
  AND list_bool_and(list_transform(weights, lambda layer, number: coalesce(
      list_bool_and(list_transform(layer, lambda neuron: coalesce(
          len(neuron) = 1 + if(number = 1, 10, len(weights[number - 1]))
          AND len(neuron) = len(list_filter(neuron, lambda w: isfinite(w))), false))), false)))
)"""


def _layer_outputs(layers: str, inputs: str = INPUTS) -> str:
    """Build a forward pass through ``layers`` that yields the last layer's activations.

    The accumulator is wrapped in a list so that its type matches the elements of ``layers``.
    """
    weighted_sum = "(neuron[1] + list_dot_product(neuron[2:], signal[1]))"
    activation_expr = (
        f"if(activation = 'tanh', tanh({weighted_sum}), 1 / (1 + exp(-{weighted_sum})))"
    )
    reducer = f"lambda signal, neurons: [list_transform(neurons, lambda neuron: {activation_expr})]"
    return f"list_reduce(list_prepend([[{inputs}]::DOUBLE[]], {layers}), {reducer})[1]"


def predict(inputs: str = INPUTS) -> str:
    return f"{_layer_outputs('weights', inputs)}[1]"


def half_mse(label: str, prediction: str) -> str:
    return f"avg(({label} - {prediction}) ** 2) / 2"


def mape(label: str, prediction: str) -> str:
    return f"avg(abs({label} - {prediction}) / abs(nullif({label}, 0)))"


SCORED_EXAMPLES = f"""
SELECT model_name, example_id, tollgate_id, volume, {predict()} AS prediction
FROM {USABLE_NETWORKS}, (FROM feature_rows WHERE {FINITE_INPUTS})
"""

PREDICTIONS = f"SELECT model_name, example_id, prediction FROM ({SCORED_EXAMPLES})"

NEURON_ACTIVITY = f"""
WITH layers AS (SELECT *, unnest(range(len(weights)))::INT AS layer FROM {USABLE_NETWORKS}),
neurons AS (
    SELECT model_name, layer, unnest(range(len(weights[layer + 1])))::INT AS neuron FROM layers
),
results AS (
    SELECT model_name, layer, {_layer_outputs("weights[:layer + 1]")} AS outputs
    FROM layers, (FROM feature_rows WHERE {FINITE_INPUTS})
)
SELECT model_name, layer, neuron, count(outputs) AS n, avg(outputs[neuron + 1]) AS mean_output,
       min(outputs[neuron + 1]) AS min_output, max(outputs[neuron + 1]) AS max_output
FROM neurons LEFT JOIN results USING (model_name, layer) GROUP BY ALL
"""

ERRORS_BY_GATE = f"""
SELECT model_name, tollgate_id, count(*) AS n, count(*) FILTER (volume = 0) AS n_zero,
       {half_mse("volume", "prediction")} AS half_mse, {mape("volume", "prediction")} AS mape
FROM ({SCORED_EXAMPLES}) WHERE isfinite(volume) GROUP BY ALL
"""

MATRIX_ERRORS = f"""
WITH scored AS (
    SELECT model_name, label,
           {predict(", ".join(f"features[{i}]" for i in range(1, 11)))} AS prediction
    FROM {USABLE_NETWORKS}, ({files_sql.EXAMPLES})
)
SELECT model_name, count(label) AS n, count(*) FILTER (label = 0) AS n_zero,
       {half_mse("label", "prediction")} AS half_mse, {mape("label", "prediction")} AS mape
FROM {USABLE_NETWORKS} LEFT JOIN scored USING (model_name) GROUP BY ALL
"""

_INPUTS_AT_LEVEL = ", ".join(
    f"if(input_name = '{col}', level_no / 10, {col})" for col in schemas.INPUTS
)

RESPONSE_CURVES = f"""
SELECT model_name, input_name, level_no::INT AS level_no, count(example_id) AS n,
       avg(if(example_id IS NULL, NULL, {predict(_INPUTS_AT_LEVEL)})) AS mean_prediction
FROM {USABLE_NETWORKS}
CROSS JOIN unnest({list(schemas.INPUTS[1:])}) names(input_name)
CROSS JOIN range(11) levels(level_no)
LEFT JOIN (FROM feature_rows WHERE {FINITE_INPUTS}) ON true
GROUP BY ALL
"""


def _score_pairs_query(scaled_pairs: str) -> str:
    return f"""
SELECT *, {FORECAST} AS forecast
FROM (SELECT model_name, examples.*, {predict()} AS prediction
      FROM {USABLE_NETWORKS}, ({features_sql.lag_features_query(scaled_pairs)}) examples)
"""


_SCORED_TEST_PERIOD = _score_pairs_query(features_sql.SCALED_TEST_PAIRS)

TEST_ERRORS = f"""
SELECT model_name, count(prediction) AS n, count(*) FILTER (vehicles = 0) AS n_zero,
       {half_mse("volume", "prediction")} AS half_mse, {mape("vehicles", "forecast")} AS mape
FROM {USABLE_NETWORKS} LEFT JOIN ({_SCORED_TEST_PERIOD}) USING (model_name) GROUP BY ALL
"""

VEHICLE_FORECASTS = f"""
SELECT model_name, {PAIR_KEYS}, vehicles AS volume, forecast FROM ({_SCORED_TEST_PERIOD})
"""

ERRORS_BY_SERIES_HOUR = f"""
SELECT model_name, {SERIES}, hour(window_start)::INT AS hour_of_day, count(*) AS n,
       avg(forecast - volume) AS bias, {half_mse("volume", "forecast")} AS half_mse,
       {mape("volume", "forecast")} AS mape
FROM ({VEHICLE_FORECASTS}) GROUP BY ALL
"""

FORECAST_INTERVALS = f"""
WITH spreads AS (
    SELECT model_name, {SERIES}, hour(window_start) AS hour, count(*) AS n,
           quantile_cont(vehicles - forecast, [0.05, 0.95]) AS ends
    FROM ({_score_pairs_query(features_sql.SCALED_TRAINING_PAIRS)}) GROUP BY ALL
)
SELECT model_name, {PAIR_KEYS}, volume, forecast, coalesce(n, 0) AS n_residuals,
       forecast + ends[1] AS lower_bound, forecast + ends[2] AS upper_bound,
       volume BETWEEN lower_bound - 1e-6 AND upper_bound + 1e-6 AS covered
FROM (SELECT *, hour(window_start) AS hour FROM ({VEHICLE_FORECASTS}))
LEFT JOIN spreads USING (model_name, {SERIES}, hour)
"""

RUSH_ALERTS = f"""
WITH high_counts AS (
    FROM volumes WHERE volume IS NOT NULL
    QUALIFY 10 * count(*) OVER (PARTITION BY {SERIES} ORDER BY volume)
        >= 9 * count(*) OVER (PARTITION BY {SERIES})
),
levels AS (SELECT {SERIES}, min(volume) AS rush_level FROM high_counts GROUP BY ALL)
SELECT model_name, {PAIR_KEYS}, rush_level, volume, forecast,
       CASE WHEN volume <= rush_level THEN 'false_alarm'
            WHEN forecast <= rush_level THEN 'miss' ELSE 'hit' END AS outcome
FROM ({VEHICLE_FORECASTS}) JOIN levels USING ({SERIES})
WHERE forecast > rush_level OR volume > rush_level
"""

TRAINING_BOUNDS = features_sql.minmax_bounds_query(features_sql.TRAINING_PAIRS)

# Scaled observations with all seven measures present, plus the volume scaling bounds.
SCALED_OBSERVATIONS = f"""
FROM (SELECT obs_id, area_id, obs_date, obs_hour, low_volume, high_volume,
             {", ".join(f"{scale(f'o.{col}', col)} AS {col}" for col in schemas.MEASURES)}
      FROM ({features_sql.clean_weather_query("weather")}) o, ({TRAINING_BOUNDS}))
WHERE COLUMNS(*) IS NOT NULL
"""

# Model inputs for the next window, using the current row's ``prediction`` and ``slot_volume``.
NEXT_INPUTS = f"""tollgate_id, {", ".join(schemas.MEASURES)}, prediction,
    coalesce({scale("slot_volume", "volume")}, prediction)"""

NEXT_HOURS = f"""
WITH RECURSIVE history AS (FROM volumes WHERE {COMPLETE_COUNT}),
slots AS (
    SELECT {SERIES}, strftime(window_start, '%H:%M') AS slot,
           last(volume ORDER BY window_start, count_id) AS slot_volume
    FROM history GROUP BY ALL
),
ends AS (
    SELECT {SERIES}, max(window_start) AS last_start,
           last(volume ORDER BY window_start, count_id) AS last_volume
    FROM history GROUP BY ALL
),
last_weather AS (
    FROM ({SCALED_OBSERVATIONS})
    QUALIFY row_number() OVER (
        PARTITION BY area_id ORDER BY obs_date DESC, obs_hour DESC, obs_id DESC) = 1
),
ahead AS (
    SELECT model_name, {SERIES}, 0 AS step, last_start AS window_start,
           {scale("last_volume", "volume")} AS prediction
    FROM {USABLE_NETWORKS}, (ends JOIN last_weather USING (area_id))
    UNION ALL
    SELECT model_name, {SERIES}, step + 1, target, {predict(NEXT_INPUTS)}
    FROM (SELECT *, window_start + INTERVAL 20 MINUTE AS target,
                 strftime(target, '%H:%M') AS slot FROM ahead WHERE step < 6)
    JOIN networks USING (model_name) JOIN last_weather USING (area_id)
    LEFT JOIN slots USING ({SERIES}, slot)
)
SELECT model_name, {SERIES}, step, window_start, {FORECAST} AS forecast
FROM ahead JOIN last_weather USING (area_id) WHERE step > 0
"""

ERRORS_BY_STEP = f"""
SELECT model_name, step, count(*) AS n, count(*) FILTER (volume = 0) AS n_zero,
       {half_mse("volume", "forecast")} AS half_mse, {mape("volume", "forecast")} AS mape
FROM ({NEXT_HOURS}) JOIN (
    FROM test_volumes WHERE {COMPLETE_COUNT}
    QUALIFY count_id = max(count_id) OVER (PARTITION BY {SERIES}, window_start)
) USING ({SERIES}, window_start)
GROUP BY ALL
"""

NAIVE_ERRORS = f"""
WITH later AS (
    SELECT *, strftime(window_start, '%H:%M') AS slot,
           lag(volume) OVER (PARTITION BY {SERIES} ORDER BY window_start, count_id) AS prev_window,
           lag(volume) OVER (
               PARTITION BY {SERIES}, {SLOT} ORDER BY window_start, count_id) AS prev_slot
    FROM test_volumes WHERE {COMPLETE_COUNT}
),
means AS (
    SELECT {SERIES}, strftime(window_start, '%H:%M') AS slot, avg(volume) AS slot_mean
    FROM volumes WHERE {COMPLETE_COUNT} GROUP BY ALL
),
forecasts AS (FROM later LEFT JOIN means USING ({SERIES}, slot))
""" + " UNION ALL ".join(
    f"""
SELECT '{method}' AS method, count({method}) AS n, {half_mse("volume", method)} AS half_mse,
       {mape("volume", method)} AS mape FROM forecasts"""
    for method in ("prev_window", "prev_slot", "slot_mean")
)

"""Range and as-of joins between traffic counts and weather observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.clock import add_minutes
from flowcast.functions.numeric import all_present
from flowcast.operators.counting import aggregate_by_window
from flowcast.operators.lookup import join_lookup
from flowcast.operators.ordered import OrderedRows
from flowcast.operators.repair import OBSERVATION_ORDER
from flowcast.schemas import MEASURES, WEATHER_BAND_HOURS
from flowcast.sources.workspace import materialize


def join_weather(
    counts: DataFrame,
    weather: DataFrame,
    span_hours: int = WEATHER_BAND_HOURS,
    how: str = "inner",
) -> DataFrame:
    """Range-join each count to every observation in its area whose validity band covers its hour.

    A band lasts ``span_hours`` from the observation's hour and is truncated at midnight. A count
    that matches several bands appears once per band. An unmatched count is dropped, unless its
    timestamp is non-null and ``how`` is ``left``.

    Time is bucketed into periods of one band length, and the join key is area and period. A band
    overlaps at most two periods, and only one if the observation is on schedule. This keeps
    replication of weather rows low and avoids skew by spreading a hot area across its periods.

    Neither side is broadcast. They grow together, and both compress so well that Spark would
    mistake millions of rows for a small table.
    """
    span = f"{span_hours} hours"
    periods_sql = (
        "IF(_until > _first.end, array(_first.start, _first.end), array(_first.start))"
    )

    def hour_to_timestamp(hour_sql: str) -> Column:
        return add_minutes("obs_date", F.expr(f"60 * {hour_sql}"))

    bands_df = (
        weather.where(f"obs_hour > {-span_hours} AND obs_hour < 24")
        .withColumnRenamed("area_id", "_area_id")
        .withColumns(
            {
                "_from": hour_to_timestamp("greatest(obs_hour, 0)"),
                "_until": hour_to_timestamp(f"least(obs_hour + {span_hours}, 24)"),
            }
        )
        .withColumn("_first", F.window("_from", span))
        .withColumn("_band_period", F.explode(F.expr(periods_sql)))
    )
    join_condition = F.expr(
        "area_id = _area_id AND _period = _band_period "
        "AND window_start >= _from AND window_start < _until"
    )
    bucketed_df = counts.withColumn("_period", F.window("window_start", span)["start"])
    joined_df = bucketed_df.join(bands_df.hint("merge"), join_condition, how)
    return joined_df.drop(
        "_period", "_area_id", "_from", "_until", "_first", "_band_period"
    )


def aggregate_hourly_volumes(counts: DataFrame) -> DataFrame:
    """Pre-aggregate counts to one row per area and hour, for use in ``join_weather``.

    All counts within an hour match the same observations. A job that only aggregates the joined
    rows can join this much smaller table instead, which has no hot keys.
    """
    agg_sql = [
        "count(*) AS n_counts",
        "count(volume) AS n_volumes",
        "sum(double(volume)) AS sum_volume",
        "min(volume) AS min_volume",
        "max(volume) AS max_volume",
    ]
    aggregates = [F.expr(sql) for sql in agg_sql]
    return aggregate_by_window(
        counts, "window_start", ["area_id"], aggregates, minutes=60
    )


def filter_complete_observations(weather: DataFrame) -> DataFrame:
    """Filter cleaned weather data to the observations that have all seven measures."""
    return weather.where(all_present(MEASURES))


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each area."""
    latest = F.max(F.struct(*OBSERVATION_ORDER, *MEASURES)).alias("last")
    return observations.groupBy("area_id").agg(latest).select("area_id", "last.*")


def join_weather_as_of(windows_df: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join each distinct ``area_id`` and ``window_start`` to the latest observed measures.

    Windows are unioned with the area's observations, sorted and forward-filled, which avoids
    comparing each window with every observation. The sort only covers the dates from an area's
    earliest window to its latest, plus the last observation before that range. Windows before an
    area's first observation are dropped.
    """
    keys_df = windows_df.select("area_id", "window_start").withColumns(
        {"obs_date": F.to_date("window_start"), "obs_hour": F.hour("window_start")}
    )
    date_bounds = [
        F.min("obs_date").alias("_first_day"),
        F.max("obs_date").alias("_last_day"),
    ]
    obs_df = join_lookup(
        observations, keys_df.groupBy("area_id").agg(*date_bounds), ["area_id"]
    )
    pruned_df = get_latest_observations(
        obs_df.where("obs_date < _first_day")
    ).unionByName(
        obs_df.where("obs_date BETWEEN _first_day AND _last_day").select(
            observations.columns
        )
    )
    packed_df = pruned_df.select(
        "area_id", *OBSERVATION_ORDER, F.struct(*MEASURES).alias("_measures")
    )
    union_df = materialize(
        keys_df.distinct().unionByName(packed_df, allowMissingColumns=True)
    )

    # Observations have a null window_start, so they sort before the windows in the same hour.
    order_by = ["obs_date", "obs_hour", "window_start", "obs_id"]
    filled = OrderedRows.of(union_df, ["area_id"], order_by).nearest(
        "_measures", "_last", "_next"
    )
    matched_df = filled.rows().where(all_present(["window_start", "_last"]))
    return matched_df.select("area_id", "window_start", "_last.*")

"""Reports on daily traffic patterns for lane capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.clock import add_minutes, minute_of_day
from flowcast.functions.numeric import all_finite, all_present
from flowcast.operators.boxplots import box_outliers
from flowcast.operators.counting import aggregate_by_window, count_by_window
from flowcast.operators.joins import aggregate_hourly_volumes, join_weather
from flowcast.operators.ranking import approximate_quantiles
from flowcast.plans.forecasts import filter_complete_counts
from flowcast.schemas import ENTRY, EXIT, MINUTES_PER_DAY, SERIES, WINDOW_MINUTES

LOAD_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def count_passages_by_series(passages: DataFrame) -> DataFrame:
    """Count passages per series and window, excluding those with a null gate or direction."""
    return count_by_window(passages.where(all_present(SERIES)))


def volume_outliers(counts: DataFrame) -> DataFrame:
    """Return the counts outside the box-plot fences for their series and hour of day."""
    hourly = filter_complete_counts(counts).withColumn(
        "hour_of_day", F.hour("window_start")
    )
    outliers = box_outliers(hourly, "volume", [*SERIES, "hour_of_day"])
    return outliers.select(
        "count_id", *SERIES, "window_start", "volume", "fence_low", "fence_high"
    )


def load_quantiles(counts: DataFrame) -> DataFrame:
    """Compute approximate volume quantiles per direction and hour of day, across all gates."""
    valid_counts = counts.where(all_present(["direction", "window_start", "volume"]))
    hourly = valid_counts.withColumn("hour_of_day", F.hour("window_start"))
    keys = ["direction", "hour_of_day"]
    quantiles = approximate_quantiles(hourly, "volume", keys, LOAD_QUANTILES)
    return quantiles.select(*keys, "n", *LOAD_QUANTILES)


def slot_profile(counts: DataFrame) -> DataFrame:
    """Compute mean and max volume per series and time slot (0-71), for weekdays and weekends."""
    is_weekend = F.expr("weekday(window_start) >= 5 AS is_weekend")
    slot = (minute_of_day("window_start") / WINDOW_MINUTES).cast("int").alias("slot")
    return (
        filter_complete_counts(counts)
        .groupBy(*SERIES, is_weekend, slot)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(volume) AS mean_volume"),
            F.expr("max(volume) AS max_volume"),
        )
    )


def rush_hour_peaks(passages: DataFrame) -> DataFrame:
    """Find the busiest 60 minutes per series and date, breaking ties by earliest start."""
    day_keys = [*SERIES, "pass_date"]
    counts = count_passages_by_series(passages).withColumns(
        {
            "pass_date": F.to_date("window_start"),
            "minute": minute_of_day("window_start"),
        }
    )
    # Each window contributes to three rolling hours: the one it starts and the two before that.
    # Both aggregations group within a series and day (at most 72 counts), so they share one shuffle.
    rolling_hours = (
        counts.repartition(*day_keys)
        .withColumn("back", F.explode(F.lit(list(range(0, 60, WINDOW_MINUTES)))))
        .groupBy(*day_keys, F.expr("minute - back AS start"))
        .agg(
            F.expr("sum(volume) AS in_hour"),
            F.expr("sum(IF(back = 0, volume, 0)) AS in_window"),
        )
    )
    is_within_day = f"start BETWEEN 0 AND {MINUTES_PER_DAY - 60}"
    peaks = rolling_hours.groupBy(*day_keys).agg(
        F.expr(
            f"min(struct(-in_hour, start, in_hour)) FILTER (WHERE {is_within_day}) AS peak"
        ),
        F.expr("sum(in_window) AS day_volume"),
    )
    return peaks.select(
        *day_keys,
        add_minutes("pass_date", F.col("peak.start")).alias("peak_start"),
        F.expr("peak.in_hour AS peak_volume"),
        "day_volume",
        F.expr("peak.in_hour / day_volume AS peak_share"),
    )


def entry_exit_balance(passages: DataFrame) -> DataFrame:
    """Count entries and exits per area and window, with their running balance since midnight."""
    aggregations = [
        F.count_if(F.col("direction") == ENTRY).alias("n_entries"),
        F.count_if(F.col("direction") == EXIT).alias("n_exits"),
    ]
    valid_passages = passages.where(F.col("direction").isin(ENTRY, EXIT))
    window_counts = aggregate_by_window(
        valid_passages, "pass_time", ["area_id"], aggregations
    )
    # Each partition (area and day) has at most 72 rows, regardless of traffic volume.
    daily_window = Window.partitionBy("area_id", F.to_date("window_start")).orderBy(
        "window_start"
    )
    return window_counts.withColumn(
        "day_balance", F.expr("sum(n_entries - n_exits)").over(daily_window)
    )


def rain_effect(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare mean volume in wet and dry weather, per area and hour of day."""
    hourly_volumes = aggregate_hourly_volumes(counts.where("volume IS NOT NULL"))
    joined = join_weather(hourly_volumes, weather.where(all_finite(["precipitation"])))
    filters = {
        "wet": "FILTER (WHERE precipitation > 0)",
        "dry": "FILTER (WHERE precipitation <= 0)",
    }
    count_exprs = [
        f"nvl(sum(n_volumes) {clause}, 0) AS n_{condition}"
        for condition, clause in filters.items()
    ]
    mean_exprs = [
        f"sum(sum_volume) {clause} / sum(n_volumes) {clause} AS mean_{condition}"
        for condition, clause in filters.items()
    ]
    return (
        joined.groupBy("area_id", F.hour("window_start").alias("hour_of_day"))
        .agg(*map(F.expr, [*count_exprs, *mean_exprs]))
        .withColumn("wet_ratio", F.try_divide("mean_wet", "mean_dry"))
    )

"""Event counts over tumbling time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.clock import add_minutes, minute_of_day, window_end
from flowcast.schemas import MINUTES_PER_DAY, SERIES, WINDOW_MINUTES


def aggregate_by_window(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Aggregate per key and ``window_start``. Rows with a null timestamp are ignored.

    Partial aggregation runs before the shuffle, so a hot key does not cause skew.
    """
    start = F.window(time_col, f"{minutes} minutes")["start"]
    aggregated_df = (
        df.withColumn("_start", start).groupBy(*keys, "_start").agg(*aggregates)
    )
    return aggregated_df.withColumnRenamed("_start", "window_start")


def count_by_window(
    df: DataFrame,
    time_col: str = "pass_time",
    keys: Sequence[str] = SERIES,
    minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Count the rows per key and window as ``volume``. Empty windows are omitted."""
    counts = aggregate_by_window(
        df, time_col, keys, [F.expr("count(*) AS volume")], minutes
    )
    end = window_end("window_start", minutes).alias("window_end")
    return counts.select(*keys, "window_start", end, "volume")


def fill_empty_windows(counts: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Zero-fill the missing windows of each day on which a key has at least one count.

    ``counts`` is the output of ``count_by_window``, so each key has at most 72 rows per day.
    """
    entry = F.struct(minute_of_day("window_start"), "volume")
    daily_df = counts.groupBy(*keys, F.to_date("window_start").alias("day")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_minute")
    )
    minutes = F.expr(
        f"explode(sequence(0, {MINUTES_PER_DAY - 1}, {WINDOW_MINUTES})) AS minute"
    )
    return daily_df.select("*", minutes).select(
        *keys,
        add_minutes("day", F.col("minute")).alias("window_start"),
        F.expr("nvl(by_minute[minute], 0) AS volume"),
    )

"""Queries on passages and window counts."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.models.autocorrelation import autocorrelation
from flowcast.operators import counting, lags
from flowcast.operators.ranking import add_dense_rank
from flowcast.plans import quality, traffic
from flowcast.schemas import WINDOW_KEYS
from flowcast.sources.tables import load_table


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "volumes").select(
        "count_id", *WINDOW_KEYS, "volume"
    )


def count_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per gate, direction and 20-minute window."""
    return counting.count_by_window(load_table(spark, data_dir, "passages"))


def fill_empty_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled counts for all 72 windows of each day on which a series had traffic."""
    passages = load_table(spark, data_dir, "passages")
    return counting.fill_empty_windows(traffic.count_passages_by_series(passages))


def rush_hour_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest hour per series and day, and its share of the day's traffic."""
    return traffic.rush_hour_peaks(load_table(spark, data_dir, "passages"))


def entry_exit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and exits per area and window, with their running daily balance."""
    return traffic.entry_exit_balance(load_table(spark, data_dir, "passages"))


def window_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each count the dense rank of its window start across all series."""
    windows = _counts(spark, data_dir).select("count_id", "window_start")
    return add_dense_rank(windows, "window_start", "window_no")


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts outside the box-plot fences for their series and hour of day."""
    return traffic.volume_outliers(_counts(spark, data_dir))


def volume_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate volume quantiles per direction and hour of day."""
    return traffic.load_quantiles(_counts(spark, data_dir))


def slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' traffic by time of day, for weekdays and weekends."""
    return traffic.slot_profile(_counts(spark, data_dir))


def lag_previous_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous volume in the same series to each count."""
    return lags.lag_previous_window(_counts(spark, data_dir))


def lag_previous_window_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous volume to each count, using a global ordering across all series."""
    return lags.lag_previous_window(_counts(spark, data_dir), scope="global")


def lag_same_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the series' previous volume at the same time of day to each count."""
    return lags.lag_same_slot(_counts(spark, data_dir))


def lag_same_slot_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous volume at the same time of day, using a global ordering across all series."""
    return lags.lag_same_slot(_counts(spark, data_dir), scope="global")


def stale_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lags per series that reference the wrong window due to gaps or duplicates."""
    return quality.stale_lag_report(_counts(spark, data_dir))


def volume_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' volume autocorrelation at lags from 20 minutes to one week."""
    return autocorrelation(load_table(spark, data_dir, "volumes"))

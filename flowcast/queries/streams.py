"""Queries that read tables as streams and return the result once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.queries import inputs, resolve_output_path
from flowcast.sources.tables import load_table, stream_table
from flowcast.streaming.counts import LatePassages, RollingHourCounts, WindowCounts
from flowcast.streaming.forecasts import NextWindowForecast
from flowcast.streaming.ingest import PassageLoader
from flowcast.streaming.lags import LagFeatures
from flowcast.streaming.models import LiveScoring, OnlineTraining
from flowcast.streaming.weather import WeatherJoin, WindDirectionImputer


def stream_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate a passage stream into counts per 20-minute tumbling window."""
    job = WindowCounts(spark, resolve_output_path(spark, output))
    return job.drain(stream_table(spark, data_dir, "passages"))


def stream_late_passages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count on-time and late passages per window, relative to its publishing deadline."""
    job = LatePassages(spark, resolve_output_path(spark, output))
    return job.drain(stream_table(spark, data_dir, "passages"))


def stream_rolling_hour(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count passages per tollgate over a one-hour window that slides every 20 minutes."""
    job = RollingHourCounts(spark, resolve_output_path(spark, output))
    return job.drain(stream_table(spark, data_dir, "passages"))


def stream_passage_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of raw passage lines into a typed table, summarised per area and date."""
    job = PassageLoader(spark, resolve_output_path(spark, output))
    return job.drain(stream_table(spark, data_dir, "passage_lines"))


def stream_join_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the count stream to the weather stream by three-hour time band."""
    job = WeatherJoin(spark, resolve_output_path(spark, output))
    counts, weather = (
        stream_table(spark, data_dir, name) for name in ("volumes", "weather")
    )
    return job.drain(job.feed(counts, weather))


def stream_wind_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute a stream's missing wind directions from neighbouring readings in arrival order."""
    job = WindDirectionImputer(spark, resolve_output_path(spark, output))
    return job.replay(load_table(spark, data_dir, "weather"), "obs_id")


def stream_lag_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute both lag features for a count stream, updating them as late counts arrive."""
    job = LagFeatures(spark, resolve_output_path(spark, output))
    return job.replay(load_table(spark, data_dir, "volumes"), "count_id")


def stream_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running error metrics for the saved networks on a stream of examples."""
    output_path = resolve_output_path(spark, output)
    job = LiveScoring(spark, output_path, inputs.load_saved_networks(spark, data_dir))
    return job.drain(stream_table(spark, data_dir, "feature_rows"))


def stream_next_window_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a next-window forecast for each series from a passage stream."""
    job = NextWindowForecast(
        spark,
        resolve_output_path(spark, output),
        load_table(spark, data_dir, "weather"),
        inputs.fit_training_bounds(spark, data_dir),
        inputs.load_saved_networks(spark, data_dir),
    )
    return job.drain(stream_table(spark, data_dir, "passages"))


def stream_online_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the saved networks on each batch of examples before and after training on it."""
    output_path = resolve_output_path(spark, output)
    job = OnlineTraining(
        spark, output_path, inputs.load_saved_networks(spark, data_dir)
    )
    return job.replay(load_table(spark, data_dir, "feature_rows"), "example_id")

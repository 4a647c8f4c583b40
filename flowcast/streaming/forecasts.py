"""Continuously updated forecasts for the next window of each series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcast.functions.clock import minute_of_day, window_end
from flowcast.functions.numeric import all_present
from flowcast.models.network import Network
from flowcast.operators.counting import count_by_window
from flowcast.operators.joins import filter_complete_observations, join_weather_as_of
from flowcast.operators.lookup import join_lookup
from flowcast.operators.repair import clean_weather
from flowcast.operators.scaling import Bounds
from flowcast.plans.forecasts import forecast_from_series_state, get_latest_series_state
from flowcast.schemas import SERIES, WINDOW_KEYS, WINDOW_SCHEMA
from flowcast.sources.stored_table import StoredTable, latest_by_keys
from flowcast.sources.workspace import materialize
from flowcast.streaming.feed_job import MicroBatchJob


def _get_latest_count_per_slot(counts: DataFrame) -> DataFrame:
    """Return the total volume of the latest window for each series and time-of-day slot."""
    # Window partitions stay small: a series has at most one row per slot, day and stored directory.
    with_slot_df = counts.withColumn("slot", minute_of_day("window_start"))
    latest_start = F.max("window_start").over(Window.partitionBy(*SERIES, "slot"))
    latest_df = with_slot_df.withColumn("latest", latest_start).where(
        "window_start = latest"
    )
    return latest_df.groupBy(*WINDOW_KEYS, "slot").agg(F.sum("volume").alias("volume"))


class NextWindowForecast(MicroBatchJob):
    """Forecasts the window following each series' latest window from a stream of passages.

    State is bounded: it holds the latest count in each of a series' 72 time-of-day slots.
    A late passage either increments one of these counts, correcting the forecast, or is too old
    to affect it. Forecasts are recomputed only for the series present in the micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weather: DataFrame,
        bounds: Bounds,
        networks: Sequence[Network],
    ):
        super().__init__(spark, folder)
        self._observations = materialize(
            filter_complete_observations(clean_weather(weather))
        )
        self._bounds, self._networks = bounds, networks
        slot_schema = f"{WINDOW_SCHEMA}, volume BIGINT"
        self._slots = StoredTable(
            spark, f"{folder}/slots", slot_schema, combine=_get_latest_count_per_slot
        )
        forecast_schema = (
            f"model_name STRING, {WINDOW_SCHEMA}, forecast DOUBLE, version BIGINT"
        )
        keep_latest = latest_by_keys("model_name", *SERIES)
        self.forecasts = StoredTable(
            spark, f"{folder}/forecasts", forecast_schema, combine=keep_latest
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = [*SERIES, "pass_time"]
        return stream_df.select(*columns).where(all_present(columns))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._slots.append(count_by_window(batch_df).drop("window_end"), batch_id)

        affected_series_df = self._slots.read_batch(batch_id).select(*SERIES).distinct()
        state_df = get_latest_series_state(
            _get_latest_count_per_slot(
                join_lookup(self._slots.changes(), affected_series_df, SERIES, "semi")
            )
        )
        state_df = materialize(
            state_df.withColumn("window_start", window_end("last_start"))
        )
        enriched_df = join_lookup(
            state_df,
            join_weather_as_of(state_df, self._observations),
            ["area_id", "window_start"],
        )
        forecasts_df = forecast_from_series_state(
            enriched_df, self._bounds, self._networks, 1
        )
        self.forecasts.append(
            forecasts_df.withColumn("version", F.lit(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self.forecasts.read().drop("version")

"""Streaming join and imputation for weather observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.numeric import all_finite, all_present
from flowcast.operators.joins import join_weather
from flowcast.operators.repair import mean_of_neighbours, with_valid_neighbours
from flowcast.schemas import (
    MEASURES,
    WIND_SENTINEL,
    TABLE_SCHEMAS,
    WINDOW_DATE,
    WINDOW_SCHEMA,
    double_columns_ddl,
)
from flowcast.sources.stored_table import StoredTable
from flowcast.sources.workspace import cached
from flowcast.streaming.feed_job import MicroBatchJob

PAIR_SCHEMA = f"count_id BIGINT, obs_id BIGINT, {WINDOW_SCHEMA}, volume BIGINT, {double_columns_ddl(MEASURES)}"


class WeatherJoin(MicroBatchJob):
    """Joins counts to weather observations by three-hour bucket, regardless of arrival order.

    Both sides are partitioned by date. A match is emitted in the batch where its later row arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = TABLE_SCHEMAS["volumes"]
        weather_schema = TABLE_SCHEMAS["weather"]
        self.pairs = StoredTable(spark, f"{folder}/pairs", PAIR_SCHEMA)
        self._counts = StoredTable(
            spark, f"{folder}/counts", counts_schema, WINDOW_DATE
        )
        self._weather = StoredTable(
            spark, f"{folder}/weather", weather_schema, "obs_date"
        )

    @staticmethod
    def feed(counts_df: DataFrame, weather_df: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks both."""
        return counts_df.unionByName(weather_df, allowMissingColumns=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(
            all_present(["window_start"]) | all_present(["obs_date", "obs_hour"])
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.append(batch_df.where("window_start IS NOT NULL"), batch_id)
        self._weather.append(batch_df.where("window_start IS NULL"), batch_id)

        weather_df = self._weather.read(self._counts.parts(written_by=batch_id))
        previous_counts_df = self._counts.changes(
            self._weather.parts(written_by=batch_id), without=batch_id
        )
        joined_df = join_weather(
            self._counts.read_batch(batch_id), weather_df
        ).unionByName(
            join_weather(previous_counts_df, self._weather.read_batch(batch_id))
        )
        self.pairs.append(joined_df, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


class WindDirectionImputer(MicroBatchJob):
    """Imputes missing wind directions from an area's neighbouring readings in arrival order.

    The stream must be ordered by ``obs_id``. The only state read across micro-batches is the
    ``open`` table: each area's last valid reading and the rows pending the next valid one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        directions_ddl = double_columns_ddl(
            ("wind_direction", "valid_before", "valid_after")
        )
        schema = f"obs_id BIGINT, area_id BIGINT, {directions_ddl}"
        self.settled = StoredTable(spark, f"{folder}/settled", schema)
        self.open = StoredTable(spark, f"{folder}/open", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        directions_df = stream_df.select("obs_id", "area_id", "wind_direction")
        return directions_df.where(all_finite(["wind_direction"]))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = batch_df.unionByName(self.open.read().select(batch_df.columns))
        with_neighbours_df = with_valid_neighbours(
            readings_df, "wind_direction", ["area_id"], ["obs_id"], WIND_SENTINEL
        )
        has_next_valid = F.col("valid_after").isNotNull()
        updates_df = with_neighbours_df.where(
            (F.col("wind_direction") == WIND_SENTINEL) | ~has_next_valid
        )
        with cached(updates_df):
            # Commit settled rows first, as they depend on the open rows from before this batch.
            self.settled.append(updates_df.where(has_next_valid), batch_id)
            self.open.replace(updates_df.where(~has_next_valid), batch_id)

    def result(self) -> DataFrame:
        """Return all imputed observations. Pending rows have only their preceding neighbour."""
        readings_df = self.settled.read().unionByName(self.open.read())
        missing_df = readings_df.where(F.col("wind_direction") == WIND_SENTINEL)
        return missing_df.select(
            "obs_id",
            "area_id",
            F.col("valid_before").alias("prev_direction"),
            F.col("valid_after").alias("next_direction"),
            mean_of_neighbours().alias("wind_direction"),
        )

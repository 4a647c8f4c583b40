"""Queries that profile weather data, impute missing values and join it to traffic counts."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.operators import boxplots, joins, repair
from flowcast.operators.ranking import approximate_quantiles, add_average_rank
from flowcast.plans import quality, traffic
from flowcast.queries import inputs
from flowcast.schemas import MEASURES, PROFILED_MEASURES, WINDOW_KEYS
from flowcast.sources.tables import load_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = load_table(spark, data_dir, "weather")
    return boxplots.unpivot_measures(weather, ["obs_id", "area_id"], PROFILED_MEASURES)


def weather_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per area and measure to help detect faulty sensors."""
    return boxplots.box_stats(
        _load_readings(spark, data_dir), "reading", ["area_id", "measure"]
    )


def weather_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings outside the box plot whiskers for their area and measure."""
    outliers = boxplots.box_outliers(
        _load_readings(spark, data_dir), "reading", ["area_id", "measure"]
    )
    return outliers.select("obs_id", "area_id", "measure", "reading", "side")


def weather_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure across all areas in a single pass."""
    readings = _load_readings(spark, data_dir)
    return approximate_quantiles(readings, "reading", ["measure"], boxplots.QUARTILES)


def weather_date_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all observations by date, assigning the average rank to ties."""
    dates = load_table(spark, data_dir, "weather").select("obs_id", "obs_date")
    return add_average_rank(dates, "obs_date", "date_rank")


def repair_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind directions, imputing sentinels from the previous and next valid readings."""
    return repair.repair_wind_direction(load_table(spark, data_dir, "weather")).select(
        "obs_id", "area_id", "obs_date", "obs_hour", "wind_direction", "was_sentinel"
    )


def wind_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wind direction by area and date rank, before and after imputation."""
    return quality.wind_repair_report(load_table(spark, data_dir, "weather"))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each count to every raw weather observation whose three-hour band covers it."""
    joined_df = joins.join_weather(*inputs.load_training_period(spark, data_dir))
    return joined_df.select(
        "count_id", "obs_id", *WINDOW_KEYS, "volume", "obs_hour", *MEASURES
    )


def weather_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many counts the weather join drops or duplicates, per area and day."""
    return quality.weather_join_coverage(*inputs.load_training_period(spark, data_dir))


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic volume in wet and dry weather, per area and hour of day."""
    return traffic.rain_effect(*inputs.load_training_period(spark, data_dir))

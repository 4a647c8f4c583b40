"""Jobs that build weather profiles and feature matrices from raw CSV files, or export tables.

Each ``*_files`` function takes input folders and delegates to a function that takes DataFrames of
raw lines, which can be called directly on data that is already loaded. Reruns overwrite the output.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators.boxplots import box_stats, unpivot_measures
from flowcast.operators.repair import repair_wind_direction
from flowcast.operators.split import TEST, TRAIN
from flowcast.plans.features import FEATURE_COLUMNS, build_features, build_joined_table
from flowcast.schemas import PROFILED_MEASURES
from flowcast.session import run_concurrently
from flowcast.sources import readers, writers
from flowcast.sources.lines import read_lines
from flowcast.sources.outputs import publish
from flowcast.sources.workspace import (
    materialize,
    read_parquet_with_schema,
    write_table,
)


class ParsedInputs(NamedTuple):
    """Typed counts and weather observations for both periods, distinguished by ``is_test``."""

    counts: DataFrame
    weather: DataFrame

    @classmethod
    def from_lines(cls, volume_lines: DataFrame, weather_lines: DataFrame) -> Self:
        counts = readers.volumes_from_lines(volume_lines).withColumnRenamed(
            "line_id", "count_id"
        )
        return cls(counts, parse_observations(weather_lines))

    def period(self, is_test: bool) -> Self:
        """Filter the counts and observations to the training or test period."""
        in_period = F.col("is_test") == is_test
        return type(self)(self.counts.where(in_period), self.weather.where(in_period))


def parse_observations(weather_lines: DataFrame) -> DataFrame:
    """Parse weather lines, using the line ID as ``obs_id``, and materialize to avoid reparsing."""
    parsed = readers.weather_from_lines(weather_lines)
    return materialize(parsed.withColumnRenamed("line_id", "obs_id"))


def write_weather_profile(weather: DataFrame, folder: str) -> DataFrame:
    """Write the per-period ``box_stats`` and the ``repaired_wind`` table; return ``box_stats``."""
    with_raw_wind = weather.withColumn("wind_as_given", F.col("wind_direction"))
    repaired = materialize(
        repair_wind_direction(with_raw_wind, ["is_test", "area_id"])
        .withColumnRenamed("wind_direction", "wind_direction_repaired")
        .withColumnRenamed("wind_as_given", "wind_direction")
    )
    repaired.where("was_sentinel").select(
        "is_test",
        "obs_id",
        "area_id",
        "obs_date",
        "obs_hour",
        "wind_direction_repaired",
    ).write.parquet(f"{folder}/repaired_wind")

    readings = unpivot_measures(
        repaired, ["is_test"], [*PROFILED_MEASURES, "wind_direction_repaired"]
    )
    return write_table(
        box_stats(readings, "reading", ["is_test", "measure"]), f"{folder}/box_stats"
    )


def profile_weather_lines(lines: DataFrame, output_folder: str) -> DataFrame:
    """Run the ``profile_weather_files`` job on a DataFrame of raw lines."""
    with publish(lines.sparkSession, output_folder) as run_folder:
        profile = write_weather_profile(parse_observations(lines), run_folder)
    return read_parquet_with_schema(profile, f"{output_folder}/box_stats")


def profile_weather_files(
    spark: SparkSession, weather_folder: str, output_folder: str
) -> DataFrame:
    """Compute box-plot statistics for raw weather files, including the repaired wind direction.

    The output contains these ``box_stats`` and the ``repaired_wind`` directions.
    """
    return profile_weather_lines(read_lines(spark, weather_folder), output_folder)


def build_matrices(
    volume_lines: DataFrame, weather_lines: DataFrame, output_folder: str
) -> DataFrame:
    """Run the ``build_feature_files`` job on DataFrames of raw lines."""
    spark = volume_lines.sparkSession
    inputs = ParsedInputs.from_lines(volume_lines, weather_lines)

    def write_period(run_folder: str, period: str) -> DataFrame:
        is_test = period == TEST
        examples = build_features(*inputs.period(is_test), scope="global").rows
        rows = examples.select(F.lit(is_test).alias("is_test"), *FEATURE_COLUMNS)
        saved = write_table(rows, f"{run_folder}/{period}_rows")
        writers.write_features(saved, f"{run_folder}/{period}")
        return saved

    with publish(spark, output_folder) as run_folder:
        rows, _ = run_concurrently(
            spark,
            lambda: write_period(run_folder, TRAIN),
            lambda: write_period(run_folder, TEST),
        )
    train, test = (
        read_parquet_with_schema(rows, f"{output_folder}/{period}_rows")
        for period in (TRAIN, TEST)
    )
    return train.unionByName(test)


def build_feature_files(
    spark: SparkSession, count_folder: str, weather_folder: str, output_folder: str
) -> DataFrame:
    """Build the training and test feature matrices from raw count and weather files.

    Files under an ``is_test=true`` folder form the test period. Each period is scaled
    independently. The output contains the ``train`` and ``test`` matrices, and the same examples
    with their keys as ``train_rows`` and ``test_rows``.
    """
    lines = read_lines(spark, count_folder), read_lines(spark, weather_folder)
    return build_matrices(*lines, output_folder)


def export_volumes(counts: DataFrame, output_folder: str) -> None:
    """Write typed counts as sorted count files that the feature job can read."""
    with publish(counts.sparkSession, output_folder) as run_folder:
        writers.write_volumes(counts, run_folder)


def export_joined_table(
    counts: DataFrame,
    weather: DataFrame,
    output_folder: str,
    file_format: str = "text",
    view: str = "counts_with_weather",
    table: str | None = None,
) -> DataFrame:
    """Save the counts joined with cleaned weather and register the result for SQL queries.

    ``view`` names a session-scoped temporary view. If ``table`` is given, the output is also
    registered as a persistent catalog table.
    """
    spark = counts.sparkSession
    joined = build_joined_table(counts, weather)
    schema = joined.schema.toNullable()
    with publish(spark, output_folder) as run_folder:
        writers.write_rows(joined, run_folder, file_format)
    if table:
        writers.register_table(spark, table, output_folder, file_format, schema)
    saved = writers.read_rows(spark, output_folder, file_format, schema)
    saved.createOrReplaceTempView(view)
    return saved

"""Queries that parse raw CSV lines or write files."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.plans import count_files, preparation, quality
from flowcast.plans.features import assemble_features
from flowcast.queries import inputs, resolve_output_path
from flowcast.sources import readers, writers
from flowcast.sources.tables import load_table, load_tables


def read_passage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid passage lines into typed rows."""
    return readers.passages_from_lines(load_table(spark, data_dir, "passage_lines"))


def read_volume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid volume lines into typed rows."""
    return readers.volumes_from_lines(load_table(spark, data_dir, "volume_lines"))


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid weather lines into typed rows."""
    return readers.weather_from_lines(load_table(spark, data_dir, "weather_lines"))


def read_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid feature matrix lines into feature vectors and labels."""
    examples = readers.examples_from_lines(load_table(spark, data_dir, "feature_lines"))
    return assemble_features(examples, ["line_id"])


def input_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count accepted and rejected lines per input file, and quarantine the rejected lines."""
    lines_by_source = {
        name: load_table(spark, data_dir, name) for name in quality.LAYOUTS
    }
    return quality.audit_lines(lines_by_source, resolve_output_path(spark, output))


def count_passage_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count raw passages per window, write the counts as CSV and read them back."""
    lines = load_table(spark, data_dir, "passage_lines")
    return count_files.count_passage_lines(lines, resolve_output_path(spark, output))


def profile_weather_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute box-plot statistics of raw weather per period, before and after wind imputation."""
    lines = load_table(spark, data_dir, "weather_lines")
    return preparation.profile_weather_lines(lines, resolve_output_path(spark, output))


def build_feature_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write training and test feature matrices from raw counts and weather; return their rows."""
    lines = load_tables(spark, data_dir, "volume_lines", "weather_lines")
    return preparation.build_matrices(*lines, resolve_output_path(spark, output))


def write_volume_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the counts as sorted CSV files and read back the written lines."""
    output_path = resolve_output_path(spark, output)
    preparation.export_volumes(load_table(spark, data_dir, "volumes"), output_path)
    return writers.read_written_lines(spark, output_path)


def write_joined_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join counts to imputed weather, save the result as Parquet and register it as a SQL view."""
    counts, weather = inputs.load_training_period(spark, data_dir)
    output_path = resolve_output_path(spark, output)
    return preparation.export_joined_table(counts, weather, output_path, "parquet")

"""Job that aggregates raw passage files into CSV files of counts per time window.

Passages are by far the largest input, so they are read and parsed once and never copied. That
single pass produces one aggregated table, with a ``volume`` row for each period, series and
window, and a ``fault`` row for each rejected line.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.clock import parse_window_label, window_start
from flowcast.schemas import WINDOW_KEYS
from flowcast.sources import readers, writers
from flowcast.sources.lines import (
    FILE_SPLIT_KEYS,
    with_read_order,
    with_source_location,
    read_raw_lines,
)
from flowcast.sources.outputs import publish
from flowcast.sources.workspace import materialize


def _parse_with_window_start(lines: DataFrame, layout: readers.Layout) -> DataFrame:
    return layout.parse(lines).withColumn("window_start", window_start("pass_time"))


def aggregate_passage_lines(lines: DataFrame) -> DataFrame:
    """The tally of a table of passage lines, which are all of the training period."""
    parsed_df = _parse_with_window_start(lines, readers.PASSAGE_LAYOUT).where(
        F.col("status") != readers.HEADER
    )
    aggregated_df = parsed_df.groupBy(*WINDOW_KEYS, readers.rejected_line_column()).agg(
        F.expr("count(*) AS volume")
    )
    return aggregated_df.withColumn("is_test", F.lit(False))


def aggregate_passage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a folder of passage files into window counts and rejected lines.

    Line numbers are not available during the first aggregation, so each file's header is counted
    like any other line and subtracted once it has been identified.
    """
    raw_df = with_read_order(read_raw_lines(spark, folder))
    parsed_df = _parse_with_window_start(
        raw_df, replace(readers.PASSAGE_LAYOUT, has_header=False)
    )
    rejected_line_key = F.when(
        F.col("status") == readers.REJECTED, F.struct("read_no", "line")
    )
    partial_counts_df = parsed_df.groupBy(
        *FILE_SPLIT_KEYS,
        "tollgate_id",
        "direction",
        "window_start",
        "status",
        rejected_line_key.alias("rejected"),
    ).agg(F.expr("min(read_no) AS read_no"), F.expr("count(*) AS n"))
    return (
        with_source_location(materialize(partial_counts_df), F.col("n"))
        .withColumn("line", F.col("rejected.line"))
        .groupBy("is_test", *WINDOW_KEYS, readers.rejected_line_column())
        .agg(F.expr("sum(n) - count_if(line_no = 1) AS volume"))
        .where("volume > 0")
    )


def write_counts(aggregated_df: DataFrame, folder: str, strict: bool = False) -> None:
    """Write aggregated passages to the ``counts`` and ``rejected`` subfolders of ``folder``.

    With ``strict``, any rejected line raises an error before output is written.
    """
    materialized_df = materialize(aggregated_df)
    rejected_df = readers.extract_rejected_lines(materialized_df, "area_id")
    if strict:
        readers.fail_on_rejected(rejected_df)
    rejected_df.write.parquet(f"{folder}/rejected")
    writers.write_volumes(materialized_df.where("fault IS NULL"), f"{folder}/counts")


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts written by ``write_counts``, including ``is_test`` and ``window_start``."""
    counts_df = writers.read_written_volumes(spark, f"{folder}/counts")
    return counts_df.withColumn("window_start", parse_window_label("time_window"))


def count_passage_lines(
    lines: DataFrame, output_folder: str, strict: bool = False
) -> DataFrame:
    """Like ``count_passage_files``, but take a DataFrame of raw lines as input."""
    with publish(lines.sparkSession, output_folder) as run_folder:
        write_counts(aggregate_passage_lines(lines), run_folder, strict)
    return read_counts(lines.sparkSession, output_folder).drop(
        "is_test", "window_start"
    )


def count_passage_files(
    spark: SparkSession, passage_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Count raw passages per tollgate, direction and 20-minute window, and write them as CSV.

    The output contains ``counts``, partitioned by period and area, and the ``rejected`` lines.
    Rerunning the job overwrites it.
    """
    with publish(spark, output_folder) as run_folder:
        write_counts(aggregate_passage_files(spark, passage_folder), run_folder, strict)
    return read_counts(spark, output_folder).drop("is_test", "window_start")

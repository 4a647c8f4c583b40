"""Writers for count files, feature matrix files and tables in a caller-specified format.

Each writer creates a new directory. Inside ``outputs.publish``, it replaces the previous output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowcast.functions.clock import format_window_label
from flowcast.functions.text import to_csv_line
from flowcast.operators.ordered import compute_group_sizes
from flowcast.schemas import EXAMPLE_COLUMNS, double_columns_ddl
from flowcast.sources import filesystem
from flowcast.sources.lines import read_lines

# Column names and types of a count file.
COUNT_FILE_FIELDS = {
    "tollgate_id": "INT",
    "time_window": "STRING",
    "direction": "INT",
    "volume": "BIGINT",
}


def _get_partition_columns(counts_df: DataFrame) -> list[str]:
    return [name for name in ("is_test", "area_id") if name in counts_df.columns]


def order_by_window(counts_df: DataFrame) -> DataFrame:
    """Sort each area's counts by window for writing, splitting skewed areas across tasks.

    Adds one row per area with a null ``window_start``, which sorts first as a header placeholder.
    """
    partition_cols = _get_partition_columns(counts_df)
    sort_cols = [*partition_cols, "window_start", "tollgate_id", "direction"]
    sort_cols += [name for name in ["count_id"] if name in counts_df.columns]
    df = counts_df.unionByName(
        counts_df.select(*partition_cols).distinct(), allowMissingColumns=True
    )
    if compute_group_sizes(counts_df, partition_cols).skewed:
        return df.orderBy(*sort_cols)
    return df.repartition(*partition_cols).sortWithinPartitions(*sort_cols)


def write_volumes(counts_df: DataFrame, folder: str) -> None:
    """Write counts with a non-null window as unquoted CSV to ``area_id=<area>/file=counts.csv``.

    The part files, concatenated in name order, form the area's file; only the first has a header.
    If ``is_test`` is present, it is used as an additional partition column.
    """
    sorted_df = order_by_window(counts_df.where("window_start IS NOT NULL"))
    labelled_df = sorted_df.withColumn(
        "time_window", format_window_label("window_start")
    )
    fields = [
        f"IF(window_start IS NULL, '{f}', string({f})) AS {f}"
        for f in COUNT_FILE_FIELDS
    ]
    output_df = labelled_df.selectExpr(
        *_get_partition_columns(counts_df), "'counts.csv' AS file", *fields
    )
    output_df.write.partitionBy(*_get_partition_columns(counts_df), "file").csv(folder)


def read_written_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_volumes`` output partitioned by ``is_test``. It is clean, so not validated."""
    string_ddl = ", ".join(f"{name} STRING" for name in COUNT_FILE_FIELDS)
    raw_df = spark.read.schema(f"{string_ddl}, is_test BOOLEAN, area_id BIGINT").csv(
        folder
    )
    fields = [
        F.col(name).cast(data_type) for name, data_type in COUNT_FILE_FIELDS.items()
    ]
    return raw_df.where("time_window != 'time_window'").select(
        "is_test", "area_id", *fields
    )


def read_written_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_volumes`` output as raw lines, numbered within each area's file."""
    return read_lines(spark, folder).select("area_id", "line_no", "line")


def write_features(examples_df: DataFrame, folder: str) -> None:
    """Write the ten features in model input order, followed by the label, as headerless CSV."""
    examples_df.selectExpr(*[f"double({name})" for name in EXAMPLE_COLUMNS]).write.csv(
        folder
    )


def read_written_features(
    spark: SparkSession, folder: str, numbered: bool = False
) -> DataFrame:
    """Read ``write_features`` output, adding each row's position as ``line_id`` if ``numbered``."""
    schema = double_columns_ddl(EXAMPLE_COLUMNS)
    if not numbered:
        return spark.read.csv(folder, schema, mode="FAILFAST")
    example = F.from_csv("line", schema, {"mode": "FAILFAST"})
    return read_lines(spark, folder).select("line_id", F.inline(F.array(example)))


def write_rows(df: DataFrame, folder: str, file_format: str) -> None:
    """Write a flat DataFrame in any Spark file format; ``text`` produces comma-separated lines."""
    if file_format == "text":
        df = df.select(to_csv_line(df.columns))
    df.write.format(file_format).option("header", True).save(folder)


def _get_source_and_options(file_format: str) -> tuple[str, dict[str, str]]:
    """Return the data source and options needed to read ``write_rows`` output."""
    return ("csv", {}) if file_format == "text" else (file_format, {"header": "true"})


def read_rows(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    source, options = _get_source_and_options(file_format)
    return spark.read.load(folder, source, schema, **options)


def register_table(
    spark: SparkSession,
    table_name: str,
    folder: str,
    file_format: str,
    schema: StructType,
) -> None:
    """Register ``write_rows`` output as a persistent table, never replacing a different table."""
    location = filesystem.absolute_path(spark, folder)
    if not spark.catalog.tableExists(table_name):
        source, options = _get_source_and_options(file_format)
        path = folder if ":" in folder else location
        spark.catalog.createTable(
            table_name, path, source, schema, description=location, **options
        )
    elif spark.catalog.getTable(table_name).description != location:
        raise ValueError(f"The table {table_name} exists, and is not that of {folder}")
    spark.catalog.refreshTable(table_name)

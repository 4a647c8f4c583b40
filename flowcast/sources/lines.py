"""Read input files as DataFrames of numbered lines.

Spark reads large files in splits, and a task only knows a line's position within its own split.
Numbering therefore takes two scans. The first counts the lines per split, and a cumulative sum in
file order gives each split's offset. The second adds that offset to each line's position. The
lines themselves are never sorted or copied.

Partition folders such as ``area_id=7`` and ``is_test=true`` set the area and period of their files.
Part files in a folder such as ``file=counts.csv`` form one logical file, ordered by name.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flowcast.operators.lookup import join_lookup
from flowcast.operators.ordered import OrderedRows
from flowcast.sources import filesystem
from flowcast.sources.outputs import resolve_published_path
from flowcast.sources.tables import create_small_dataframe
from flowcast.sources.workspace import materialize

# Area for files outside any ``area_id=`` folder, e.g. when there is only one junction.
DEFAULT_AREA = 0

# ``outer_folders`` is the number of leading path segments to skip when parsing partition values.
FILE_SPLIT_KEYS = ("path", "piece_start", "outer_folders")

_PATH_BYTES = 2 * 160


def _read_text_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    base_path = re.sub(r"(/[^/]*=[^/]*)*$", "", filesystem.absolute_path(spark, folder))
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS piece_start",
        f"{base_path.count('/')} AS outer_folders",
        "value AS line",
    )


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` under a folder with ``FILE_SPLIT_KEYS`` that are stable across scans.

    Spark computes file splits from the configuration and the cores available at planning time,
    so the files are read through a cloned session that pins both.
    """
    pinned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    pinned_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    lines = _read_text_lines(
        spark, pinned_session.read, resolve_published_path(spark, folder)
    )
    return create_small_dataframe(spark, [], lines.schema.toDDL()).union(lines)


def stream_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from existing and new files, with the same schema as ``read_raw_lines``."""
    return _read_text_lines(spark, spark.readStream, folder)


def with_read_order(raw_lines: DataFrame) -> DataFrame:
    """Add ``read_no`` to the output of ``read_raw_lines``. It is consecutive within a split."""
    return raw_lines.withColumn("read_no", F.monotonically_increasing_id())


def _partition_value_from_path(key: str, data_type: str, default: int | bool) -> Column:
    """Extract the value of the innermost ``key=value`` folder, raising if the cast fails."""
    base_path_pattern = F.format_string(
        "^[^/]*(?://[^/]*)?(?:/[^/]*){%d}", "outer_folders"
    )
    relative_path = F.regexp_replace("path", base_path_pattern, F.lit(""))
    value = F.try_element_at(
        F.regexp_extract_all(relative_path, F.lit(f"/{key}=([^/]*)(?=/)")), F.lit(-1)
    )
    cast_error = F.raise_error(
        F.concat(F.lit(f"A folder gives a malformed {key}: "), "path")
    )
    return F.when(value.isNull(), default).otherwise(
        F.coalesce(value.try_cast(data_type), cast_error)
    )


def with_source_location(df: DataFrame, lines_per_row: Column) -> DataFrame:
    """Add source location columns to rows that have ``FILE_SPLIT_KEYS`` and ``read_no``.

    Adds ``file_name``, ``area_id``, ``is_test``, a 1-based ``line_no`` within the file, and a
    global ``line_id`` ordered by file path. A row may aggregate several lines from one split, in
    which case it must carry the first line's ``read_no``. The input is scanned twice.
    """
    split_sizes = df.groupBy(*FILE_SPLIT_KEYS).agg(
        F.min("read_no").alias("first_read_no"), F.sum(lines_per_row).alias("lines")
    )
    source_cols = {
        "file_name": F.regexp_replace("path", r"(/file=[^/]*)/[^/]*$", "$1"),
        "area_id": _partition_value_from_path("area_id", "bigint", DEFAULT_AREA),
        "is_test": _partition_value_from_path("is_test", "boolean", False),
    }
    splits = OrderedRows.of(
        materialize(split_sizes.withColumns(source_cols)), [], FILE_SPLIT_KEYS
    )
    offsets = splits.running_total(F.col("lines"), "before", "total").rows()
    offsets = offsets.select(
        *FILE_SPLIT_KEYS,
        *source_cols,
        F.expr("before - first_read_no + 1 AS _shift"),
        F.min("before").over(Window.partitionBy("file_name")).alias("_before_file"),
    )
    return (
        join_lookup(
            df,
            offsets,
            FILE_SPLIT_KEYS,
            max_rows=splits.sizes.total,
            extra_row_bytes=_PATH_BYTES,
        )
        .withColumn("line_id", F.expr("read_no + _shift"))
        .withColumn("line_no", F.expr("line_id - _before_file"))
        .drop("_shift", "_before_file")
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Convert the output of ``read_raw_lines`` to the schema of the ``*_lines`` tables."""
    numbered_df = with_source_location(with_read_order(raw_lines), F.lit(1))
    return numbered_df.select(
        "line_id", "area_id", "file_name", "is_test", "line_no", "line"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as numbered, unmodified lines."""
    return number_lines(read_raw_lines(spark, folder))

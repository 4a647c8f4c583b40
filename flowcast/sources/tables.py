"""Read the Parquet tables in a data folder using their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowcast.schemas import TABLE_SCHEMAS

MAX_BYTES_PER_BATCH = 256 * 1024**3


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and new files, reading any backlog in size-limited batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The file stream source rejects a plain path to a single file but accepts a matching glob.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
        glob_pattern
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    # Coalesce to avoid one task per row. Leave an empty DataFrame as is so it is optimized away.
    return df.coalesce(1) if records else df

"""Shuffle partition sizing that scales with row count to keep per-task memory bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MAX_TASK_SETTING = "spark.flowcast.maxTaskRows"
MAX_TASK_ROWS = 500_000


def default_shuffle_partitions(spark: SparkSession) -> int:
    """Return the most partitions Spark uses for a shuffle by default, regardless of data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_partitions_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return ``default_shuffle_partitions``, or more if needed to meet the per-task row limit."""
    max_task_rows = int(spark.conf.get(MAX_TASK_SETTING, str(MAX_TASK_ROWS)))
    return max(default_shuffle_partitions(spark), -(-num_rows // max_task_rows))


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition a large table by the next operation's keys, so it needs no further shuffle."""
    num_partitions = shuffle_partitions_for_rows(df.sparkSession, num_rows)
    return (
        df.repartition(num_partitions, *keys)
        if keys and num_partitions > default_shuffle_partitions(df.sparkSession)
        else df
    )

"""Job entry points, each taking a Spark session and a data folder.

The data folder contains the Parquet tables defined in ``schemas.TABLE_SCHEMAS``. Queries that
write results also accept an ``output`` folder. It defaults to the application's scratch
directory, so a query can be tried out without leaving files behind.

Each module has a companion ``*_sql`` module with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests compare the two.
"""

from pyspark.sql import SparkSession

from flowcast.sources.workspace import new_scratch_path


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")

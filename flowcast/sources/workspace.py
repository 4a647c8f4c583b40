"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result written there outlives any executor. It is written as Parquet rather than with
``checkpoint()``, so that it is compressed and later steps read only the columns they need.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flowcast.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = filesystem.create_application_temp_folder(
            spark, root, "flowcast"
        )
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temp path scoped to the enclosing ``scratch_scope`` or the application."""
    return f"{_scope.get() or _get_application_folder(spark)}/{filesystem.unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so streams do not accumulate temp files."""
    with filesystem.temporary_folder(
        spark, _get_application_folder(spark), "scope"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def read_parquet_with_schema(df: DataFrame, path: str) -> DataFrame:
    """Read Parquet from ``path`` using the schema of ``df``, avoiding a schema inference job."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    df.write.options(**options).parquet(path)
    return read_parquet_with_schema(df, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage to compute it once and truncate its lineage."""
    return write_table(df, new_scratch_path(df.sparkSession, "stage"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()

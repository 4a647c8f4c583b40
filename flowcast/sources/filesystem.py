"""File system helpers for any Hadoop-compatible storage configured in Spark."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, names: Iterable[str], source: str, target: str) -> None:
    """Move the named entries from ``source`` to ``target``. Raise if a destination exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    for name in names:
        fs.mkdirs(target_path)
        dest_path = target_path.suffix(f"/{name}")
        if fs.exists(dest_path) or not fs.rename(
            source_path.suffix(f"/{name}"), dest_path
        ):
            raise FileExistsError(f"{source}/{name} cannot be moved to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. Raise if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def create_application_temp_folder(
    spark: SparkSession, parent: str, prefix: str
) -> str:
    """Create a temporary folder that is deleted when the Spark application exits."""
    folder = f"{parent}/{unique_name(prefix)}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique folder path and delete the folder on exit."""
    folder = f"{parent}/{unique_name(prefix)}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def draft_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique folder path and delete the folder if the block raises."""
    folder = f"{parent}/{unique_name(prefix)}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    except BaseException:
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def appearing_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging folder that readers ignore, and rename it to ``name`` on success."""
    with draft_folder(spark, parent, "_draft") as staging_dir:
        yield staging_dir
        fs, hadoop_path = _get_fs_and_path(spark, f"{parent}/{name}")
        if fs.exists(hadoop_path) or not fs.rename(
            _get_fs_and_path(spark, staging_dir)[1], hadoop_path
        ):
            raise FileExistsError(f"{parent}/{name} was written by another job")

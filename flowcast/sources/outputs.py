"""Publish job output to folders whose contents are replaced on each run.

The current output sits directly in its folder, so any tool can read it. Each run stages its output
under ``_runs``, which readers skip, and writes a commit record on completion. The previous output
is then archived under ``_runs`` and the new output is moved into place. A run that fails before
committing changes nothing. If it fails during the renames, the next run completes them. Output
from previous runs is never deleted, and files that no run published are left untouched.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowcast.sources import filesystem
from flowcast.sources.journal import CommitLog
from flowcast.sources.workspace import read_parquet_with_schema, scratch_scope

RUNS_FOLDER = "_runs"


def _journal(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder}/_published")


def _swap_in_run(spark: SparkSession, folder: str, record: dict) -> None:
    """Replace the previous output with the committed run, resuming any incomplete swap."""
    run_dir, previous_run_dir = (
        f"{folder}/{RUNS_FOLDER}/{record[key]}" for key in ("run", "earlier_run")
    )
    staged_names = filesystem.list_names(spark, run_dir)
    if not staged_names:
        return
    moved_names = set(record["names"]).difference(staged_names)
    previous_names = set(record["earlier_names"]).intersection(
        filesystem.list_names(spark, folder)
    )
    filesystem.move(spark, previous_names - moved_names, folder, previous_run_dir)
    filesystem.move(spark, staged_names, run_dir, folder)


@contextmanager
def publish(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder and publish its contents to ``folder`` if the block succeeds.

    Publishing moves the files, so read them from the output folder afterwards. Intermediate
    results materialized inside the block are deleted on exit.
    """
    commit_log = _journal(spark, folder)
    if last_commit := commit_log.latest():
        _swap_in_run(spark, folder, last_commit)
    previous_run = {
        "earlier_run": last_commit and last_commit["run"],
        "earlier_names": last_commit["names"] if last_commit else [],
    }
    with filesystem.draft_folder(
        spark, f"{folder}/{RUNS_FOLDER}", "run"
    ) as run_dir, scratch_scope(spark):
        yield run_dir
        names = filesystem.list_names(spark, run_dir)
        unmanaged_names = set(filesystem.list_names(spark, folder)).difference(
            previous_run["earlier_names"]
        )
        if conflicts := sorted(unmanaged_names.intersection(names)):
            raise FileExistsError(
                f"{folder} holds {conflicts}, which no earlier run published"
            )
    record = {"run": posixpath.basename(run_dir), "names": names, **previous_run}
    commit_log.append(record)
    _swap_in_run(spark, folder, record)


def publish_table(df: DataFrame, folder: str, **options: str) -> DataFrame:
    """Publish a DataFrame to ``folder`` as Parquet and read it back."""
    with publish(df.sparkSession, folder) as run_dir:
        df.write.options(**options).parquet(run_dir)
    return read_parquet_with_schema(df, folder)


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its staged location if an interrupted swap has not yet moved it.

    Models and their bounds are loaded this way so that both always come from the same run.
    """
    folder, name = posixpath.split(path.rstrip("/"))
    is_output = (
        folder
        and not folder.endswith(":")
        and filesystem.exists(spark, f"{folder}/{RUNS_FOLDER}")
    )
    record = is_output and _journal(spark, folder).latest()
    staged_path = record and f"{folder}/{RUNS_FOLDER}/{record['run']}/{name}"
    return (
        staged_path if staged_path and filesystem.exists(spark, staged_path) else path
    )


def list_stale_runs(spark: SparkSession, folder: str) -> list[str]:
    """List the folders of superseded and abandoned runs, for use by a retention policy."""
    current_run = (_journal(spark, folder).latest() or {}).get("run")
    names = filesystem.list_names(spark, f"{folder}/{RUNS_FOLDER}")
    return [f"{folder}/{RUNS_FOLDER}/{name}" for name in names if name != current_run]

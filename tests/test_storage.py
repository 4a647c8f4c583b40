"""Tests for scratch storage, the commit log, output publishing and stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowcast.session import run_concurrently
from flowcast.sources import filesystem, outputs, workspace
from flowcast.sources.journal import CommitLog
from flowcast.sources.stored_table import StoredTable
from flowcast.sources.tables import create_small_dataframe
from tests.support import SimulatedCrash, assert_rows, settings

SCHEMA = "day INT, gate INT, volume BIGINT"


def add_up(rows):
    return rows.groupBy("day", "gate").agg(F.sum("volume").alias("volume"))


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {workspace.CHECKPOINT_SETTING: str(tmp_path)}):
            materialized_df = workspace.materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_files(spark):
    def materialize_file():
        return Path(
            workspace.materialize(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_path = materialize_file()
    with workspace.scratch_scope(spark):
        scoped_paths = run_concurrently(spark, materialize_file, materialize_file)
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists()
    assert not any(path.exists() for path in scoped_paths)


def test_commit_log_returns_latest_record_and_rejects_stale_writer(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    stale_writer = CommitLog(spark, str(tmp_path))
    assert stale_writer.latest() is None
    for version in range(11):
        writer.append({"number": version})
        assert CommitLog(spark, str(tmp_path)).latest() == {"number": version}
    with pytest.raises(FileExistsError):
        stale_writer.append({"number": -1})


def publish_tables(spark, output_dir, **row_counts):
    with outputs.publish(spark, output_dir) as run_dir:
        for name, num_rows in row_counts.items():
            spark.range(num_rows).write.parquet(f"{run_dir}/{name}")


def test_parquet_readers_see_only_latest_committed_run(spark, tmp_path):
    output_dir = str(tmp_path)
    outputs.publish_table(spark.range(5), output_dir)
    outputs.publish_table(spark.range(1), output_dir)
    uncommitted_run = outputs.publish(spark, output_dir)
    spark.range(9).write.parquet(uncommitted_run.__enter__())

    assert_rows(spark.read.parquet(output_dir), [(0,)])
    assert_rows(spark.read.parquet(output_dir, recursiveFileLookup=True), [(0,)])
    stale_counts = [
        spark.read.parquet(run_dir).count()
        for run_dir in outputs.list_stale_runs(spark, output_dir)
    ]
    assert sorted(stale_counts) == [5, 9]


def test_publish_preserves_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes").write_text("kept")
    publish_tables(spark, str(tmp_path), first=1)
    publish_tables(spark, str(tmp_path), second=1)
    with pytest.raises(FileExistsError, match="notes"):
        publish_tables(spark, str(tmp_path), notes=1)
    assert sorted(path.name for path in tmp_path.glob("[a-z]*")) == ["notes", "second"]
    assert (tmp_path / "notes").read_text() == "kept"


@pytest.mark.parametrize("stop", [RuntimeError, KeyboardInterrupt])
def test_failed_run_preserves_previous_output(spark, tmp_path, stop):
    output_dir = str(tmp_path)
    publish_tables(spark, output_dir, table=1)
    with pytest.raises(stop), outputs.publish(spark, output_dir) as run_dir:
        spark.range(9).write.parquet(f"{run_dir}/table")
        raise stop
    assert_rows(spark.read.parquet(f"{output_dir}/table"), [(0,)])
    assert outputs.list_stale_runs(spark, output_dir) == []


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_swap_loses_no_data(spark, tmp_path, monkeypatch, renames):
    output_dir = str(tmp_path)
    original_move = filesystem.move
    remaining_renames = iter(range(renames))

    def move_until_crash(spark, names, source, target):
        for name in names:
            if next(remaining_renames, None) is None:
                raise SimulatedCrash
            original_move(spark, [name], source, target)

    publish_tables(spark, output_dir, weights=1, bounds=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "move", move_until_crash)
        publish_tables(spark, output_dir, weights=2, bounds=2)
    for name in ("weights", "bounds"):
        assert (
            pq.read_table(
                outputs.resolve_published_path(spark, f"{output_dir}/{name}")
            ).num_rows
            == 2
        )

    publish_tables(spark, output_dir, weights=3, bounds=3)
    run_dirs = [*outputs.list_stale_runs(spark, output_dir), output_dir]
    assert sorted(
        pq.read_table(f"{run_dir}/bounds").num_rows for run_dir in run_dirs
    ) == [1, 2, 3]


def test_unpublished_paths_resolve_unchanged(spark, tmp_path):
    for path in (
        str(tmp_path),
        f"{tmp_path}/not/there",
        f"file://{tmp_path}/*.csv",
        "not/there",
    ):
        assert outputs.resolve_published_path(spark, path) == path


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, "day")
    table.merge(
        create_small_dataframe(spark, [(1, 1, 5), (2, None, 7)], SCHEMA), add_up, "a"
    )
    unaffected_files = table.read(["1"]).inputFiles()
    table.merge(
        create_small_dataframe(spark, [(2, None, 1), (3, 1, 2)], SCHEMA), add_up, "b"
    )

    assert_rows(table.read(), [(1, 1, 5), (2, None, 8), (3, 1, 2)])
    assert table.read(["1"]).inputFiles() == unaffected_files
    assert [path.rsplit("/", 1)[1] for path in table.replaced_folders()] == ["part=2"]


@pytest.mark.parametrize("part_by", ["day", "'07:20 / 100%'"])
def test_merge_handles_null_and_special_character_partition_values(
    spark, tmp_path, part_by
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, part_by)
    for batch_id in "ab":
        table.merge(
            create_small_dataframe(spark, [(None, 1, 5)], SCHEMA), add_up, batch_id
        )
    assert_rows(table.read(), [(None, 1, 10)])


def test_batch_writes_are_idempotent_across_restarts(spark, tmp_path):
    df = create_small_dataframe(spark, [(1, 1, 5)], SCHEMA)
    for _ in range(2):
        table = StoredTable(spark, str(tmp_path), SCHEMA)
        table.append(df, "a")
        table.merge(df, add_up, "b")
    assert_rows(table.read(), [(1, 1, 10)])
    with pytest.raises(ValueError, match="already holds"):
        table.append(df, "b", "c")


def test_failed_append_is_rolled_back(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, "day")
    df = spark.range(4).selectExpr("1 AS day", "1 AS gate", "id AS volume")
    with pytest.raises(PySparkException):
        table.append(df.withColumn("volume", F.expr("1 DIV (volume - 3)")), "a")
    assert (table.batches(), table.replaced_folders()) == (set(), [])
    table.append(df, "a")
    assert table.read().count() == 4


def test_compaction_keeps_commit_log_small_across_micro_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flowcast.sources.stored_table.GATHERED_AT_ONCE", 3)
    table = StoredTable(spark, str(tmp_path), SCHEMA, "day", add_up)
    for batch_id in [*range(20), 7]:
        table.append(create_small_dataframe(spark, [(1, 1, 5)], SCHEMA), batch_id)

    assert_rows(table.read(), [(1, 1, 100)])
    record = CommitLog(spark, f"{tmp_path}/_journal").latest()
    assert not record["writes"] and sorted(record["parts"]["1"].values()) == [
        1,
        1,
        9,
        9,
    ]

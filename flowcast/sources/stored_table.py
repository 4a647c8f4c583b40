"""A Parquet table with exactly-once batch commits."""

import posixpath
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowcast.operators.tasks import repartition_if_large
from flowcast.sources import filesystem
from flowcast.sources.journal import CommitLog
from flowcast.sources.tables import create_small_dataframe
from flowcast.sources.workspace import cached

# Deliveries are identified by name, streaming micro-batches by a strictly increasing integer.
BatchId = str | int
CombineFn = Callable[[DataFrame], DataFrame]

# Tiered compaction fan-in: this many same-tier writes in a partition are merged into one folder.
GATHERED_AT_ONCE = 16

_PARTITION_COLUMN = "part"
_SINGLE_PARTITION = "all"
_WRITE_PREFIX = "write"

# Spark's folder name for null or empty partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _KeyedCombiner(NamedTuple):
    """Groups rows by key and aggregates every non-key column."""

    keys: tuple[str, ...]
    aggregate: Callable[[str], Column]

    def __call__(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in self.keys]
        return rows.groupBy(*self.keys).agg(
            *(self.aggregate(name).alias(name) for name in value_cols)
        )


def sum_by_keys(*keys: str) -> CombineFn:
    """Return a combiner that sums all non-key columns per key."""
    return _KeyedCombiner(keys, F.sum)


def latest_by_keys(*keys: str) -> CombineFn:
    """Return a combiner that keeps the row with the highest ``version`` per key."""
    return _KeyedCombiner(keys, lambda name: F.max_by(name, "version"))


class StoredTable:
    """A Parquet table with a commit log that tracks its live folders and committed batches.

    ``part_by`` is a SQL partition expression, usually a date. Without it, the table has a single
    partition. Commits are atomic: each writes new folders for the affected partitions and then
    appends one log record. They are also idempotent: batches that are already committed are
    skipped, so retrying after a failure is safe. Only one writer at a time is supported.

    With ``combine``, appended rows are deltas that are merged on read, so a micro-batch only writes
    its own rows. The log records only the latest micro-batch ID. Folders from earlier micro-batches
    are compacted, so a partition's folder count grows logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        part_by: str | None = None,
        combine: CombineFn = lambda rows: rows,
    ):
        self.schema = schema
        self._spark = spark
        self._folder = folder
        self._part_by = part_by
        self._combine = combine
        self._journal = CommitLog(spark, f"{folder}/_journal")

    def batches(self) -> set[str]:
        """Return the names of all committed deliveries."""
        return set(self._state()["writes"])

    def has(self, batch_id: BatchId) -> bool:
        state = self._state()
        return (
            batch_id <= state["last"][0]
            if isinstance(batch_id, int)
            else batch_id in state["writes"]
        )

    def parts(self, written_by: BatchId | None = None) -> list[str]:
        """List all partition names, or only those written by the given batch."""
        partitions = self._state()["parts"]
        write_id = None if written_by is None else self._write_of(written_by)
        return sorted(
            partition
            for partition, writes in partitions.items()
            if not write_id or write_id in writes
        )

    def changes(
        self, partitions: Collection[str] | None = None, without: BatchId | None = None
    ) -> DataFrame:
        """Read unmerged rows from all or the given partitions, optionally excluding one batch."""
        writes_by_partition = self._state()["parts"]
        excluded_write_id = None if without is None else self._write_of(without)
        return self._read_folders(
            (write_id, partition)
            for partition in (writes_by_partition if partitions is None else partitions)
            for write_id in writes_by_partition.get(partition, ())
            if write_id != excluded_write_id
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current merged rows from all or the given partitions."""
        df = self.changes(partitions)
        if all(len(writes) == 1 for writes in self._state()["parts"].values()):
            return df
        if isinstance(self._combine, _KeyedCombiner):
            # Keys are unique within a write, so map-side aggregation would not reduce the rows.
            df = repartition_if_large(df, self._combine.keys, df.count())
        return self._combine(df).select(df.columns)

    def read_batch(self, batch_id: BatchId) -> DataFrame:
        """Read the rows appended by a delivery or by the latest micro-batch."""
        write_id = self._write_of(batch_id)
        return self._read_folders(
            (write_id, partition) for partition in self.parts(written_by=batch_id)
        )

    def append(self, rows: DataFrame, *batch_ids: BatchId) -> None:
        """Append rows to the table."""
        self._commit(rows, batch_ids, keep_stored=True)

    def replace(self, rows: DataFrame, *batch_ids: BatchId) -> None:
        """Overwrite the partitions present in ``rows``."""
        self._commit(rows, batch_ids, keep_stored=False)

    def merge(self, rows: DataFrame, combine: CombineFn, *batch_ids: BatchId) -> None:
        """Upsert rows by rewriting the affected partitions.

        ``combine`` must return one row per key. Rows with the same key must share a partition.
        """
        if all(map(self.has, batch_ids)):
            return
        if not (self._part_by and self.parts()):
            self.replace(combine(rows.unionByName(self.read())), *batch_ids)
            return
        with cached(rows):
            partition_values = (
                rows.selectExpr(f"string({self._part_by})").distinct().collect()
            )
            affected_partitions = {
                value or _NULL_PARTITION for (value,) in partition_values
            }
            existing_df = self.read(
                [
                    partition
                    for partition in self.parts()
                    if unquote(partition) in affected_partitions
                ]
            )
            self.replace(combine(rows.unionByName(existing_df)), *batch_ids)

    def replaced_folders(self) -> list[str]:
        """List folders that the current state does not reference, for use by a retention policy."""
        writes_by_partition = self._state()["parts"]
        return [
            self._path(write_id, partition)
            for write_id in filesystem.list_names(self._spark, self._folder)
            if write_id.startswith(f"{_WRITE_PREFIX}-")
            for partition in self._parts_in(write_id)
            if write_id not in writes_by_partition.get(partition, ())
        ]

    def _state(self) -> dict:
        """Return the latest committed table state.

        ``writes`` maps each delivery to its write ID, ``last`` holds the latest micro-batch ID and
        its write ID, and ``parts`` maps each partition to its write IDs and their batch counts.
        """
        return self._journal.latest() or {"writes": {}, "last": [-1, None], "parts": {}}

    def _write_of(self, batch_id: BatchId) -> str:
        state = self._state()
        last_batch_id, last_write_id = state["last"]
        return last_write_id if batch_id == last_batch_id else state["writes"][batch_id]

    def _path(self, write_id: str, partition: str) -> str:
        return f"{self._folder}/{write_id}/{_PARTITION_COLUMN}={partition}"

    def _parts_in(self, write_id: str) -> list[str]:
        names = filesystem.list_names(self._spark, f"{self._folder}/{write_id}")
        return [
            name.removeprefix(f"{_PARTITION_COLUMN}=")
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _read_folders(self, folders: Iterable[tuple[str, str]]) -> DataFrame:
        paths = [self._path(write_id, partition) for write_id, partition in folders]
        if not paths:
            return create_small_dataframe(self._spark, [], self.schema)
        return self._spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame) -> str:
        """Combine rows, write them to a new folder and return its name as the write ID."""
        typed_df = self._combine(rows).to(StructType.fromDDL(self.schema))
        with filesystem.draft_folder(
            self._spark, self._folder, _WRITE_PREFIX
        ) as folder:
            if self._part_by:
                # Rebalance to write small partitions as one file and split large ones.
                rebalanced_df = typed_df.withColumn(
                    _PARTITION_COLUMN, F.expr(self._part_by)
                ).hint("rebalance", _PARTITION_COLUMN)
                rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
            else:
                typed_df.write.parquet(
                    f"{folder}/{_PARTITION_COLUMN}={_SINGLE_PARTITION}"
                )
        return posixpath.basename(folder)

    def _gather(self, partitions: dict[str, dict[str, int]]) -> None:
        """Compact a partition's writes once ``GATHERED_AT_ONCE`` have the same batch count."""
        batch_count = 1
        while any(
            batch_count <= max(writes.values()) for writes in partitions.values()
        ):
            to_compact = [
                (write_id, partition)
                for partition, writes in partitions.items()
                if [*writes.values()].count(batch_count) >= GATHERED_AT_ONCE
                for write_id in writes
                if writes[write_id] == batch_count
            ]
            compacted_write_id = to_compact and self._write(
                self._read_folders(to_compact)
            )
            for write_id, partition in to_compact:
                del partitions[partition][write_id]
                partitions[partition][compacted_write_id] = (
                    batch_count * GATHERED_AT_ONCE
                )
            batch_count *= GATHERED_AT_ONCE

    def _commit(
        self, rows: DataFrame, batch_ids: tuple[BatchId, ...], keep_stored: bool
    ) -> None:
        committed_ids = list(filter(self.has, batch_ids))
        if len(committed_ids) == len(batch_ids):
            return
        if committed_ids:
            raise ValueError(
                f"{self._folder} already holds {committed_ids} of these batches"
            )

        state = self._state()
        partitions = {
            partition: dict(writes) for partition, writes in state["parts"].items()
        }
        is_micro_batch = isinstance(batch_ids[0], int)
        if is_micro_batch:
            self._gather(partitions)
        write_id = self._write(rows)
        for partition in self._parts_in(write_id):
            partitions[partition] = (
                {**partitions.get(partition, {}), write_id: 1}
                if keep_stored
                else {write_id: 1}
            )
        if is_micro_batch:
            state_update = {"last": [max(batch_ids), write_id]}
        else:
            state_update = {
                "writes": {**state["writes"], **dict.fromkeys(batch_ids, write_id)}
            }
        self._journal.append({**state, **state_update, "parts": partitions})

"""Shared operator utilities: document keys, chunked Arrow mapping and size-aware joins."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowcast.llm.words import iter_text_chunks
from flowcast.operators.lookup import MAX_BROADCAST_SETTING, join_null_safe, join_salted
from flowcast.sources.workspace import new_scratch_path, write_table

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def document_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and text."""
    return docs.select(*document_key(), F.col("text").cast("string").alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in ``document`` to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("document"))


def map_texts(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    chunk_bytes: int,
) -> DataFrame:
    """Like ``mapInArrow``, but in chunks of about ``chunk_bytes`` of the ``text`` column.

    Spark's default batches can hold 64 MB of long texts, copied several times across JVM and
    Python buffers. This lowers the session's batch size unless it has been set explicitly.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(_BATCH_BYTES)))
    return df.mapInArrow(
        lambda batches: func(iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], chunk_bytes: int
) -> DataFrame:
    """Apply ``func`` to chunks of full rows to filter or transform them based on ``text``.

    Other columns are temporarily renamed by position, so any column name is safe.
    """
    names = [
        "text" if name.lower() == "text" else f"_{i}"
        for i, name in enumerate(df.columns)
    ]
    renamed = df.toDF(*names)
    return map_texts(renamed, partial(map, func), renamed.schema, chunk_bytes).toDF(
        *df.columns
    )


class MaterializedTable(NamedTuple):
    """A table in shared storage, with its row count and estimated hash table size in bytes."""

    rows: DataFrame
    size: int
    memory: int

    def join_to(
        self, other: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Null-safe join with ``other`` on the left and this table on the right.

        This table is broadcast if its estimated size is within the threshold. Otherwise both sides
        are shuffled and hot keys are salted. Joins on the document key skip skew detection, which
        would rehash every text; adaptive query execution handles skew from duplicate rows instead.
        """
        conf = other.sparkSession.conf
        if self.memory <= int(
            conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
        ):
            return join_null_safe(other, F.broadcast(self.rows), keys, how)
        if set(DOCUMENT_KEY) <= set(keys):
            return join_null_safe(other, self.rows.hint("merge"), keys, how)
        return join_salted(other, self.rows, keys, how)


def materialize(
    df: DataFrame, extra_bytes: Column | None = None, path: str | None = None
) -> MaterializedTable:
    """Write ``df`` to shared storage, collecting size metrics during the write.

    ``extra_bytes`` is the per-row size of strings and arrays, needed for tables used in joins.
    """
    observation = Observation()
    total_extra = F.sum(F.lit(0) if extra_bytes is None else extra_bytes)
    observed_df = df.observe(
        observation, F.count("*").alias("size"), total_extra.alias("extra")
    )
    stored_df = write_table(
        observed_df, path or new_scratch_path(df.sparkSession, "stage")
    )
    num_rows = observation.get["size"]
    total_extra = observation.get["extra"] or 0
    return MaterializedTable(
        stored_df,
        num_rows,
        num_rows * (_ROW_OVERHEAD_BYTES + 8 * len(df.columns)) + total_extra,
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

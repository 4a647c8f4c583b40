"""Base class for streaming jobs that handles starting, draining, replaying and resuming."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowcast.operators.batches import split_into_range_batches
from flowcast.sources import filesystem
from flowcast.sources.workspace import scratch_scope

CHECKPOINT, INBOX = "_checkpoint", "inbox"


class MicroBatchJob(ABC):
    """A streaming job that applies each micro-batch to tables stored under ``folder``.

    The directory also holds the stream's checkpoint. On restart, Spark retries the unfinished
    micro-batch with the same batch ID, and each table commits a given batch only once. A job
    restarted on the same directory therefore has exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations in the streaming plan, allowing pushdown to the scan."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``20 minutes``, else ``availableNow``."""
        existing_names = set(filesystem.list_names(self.spark, self.folder))
        if CHECKPOINT not in existing_names and existing_names - {INBOX}:
            # A new checkpoint would restart batch IDs at 0, so the tables would skip those batches.
            raise FileExistsError(
                f"{self.folder} is in use but holds no stream checkpoint"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.folder}/{CHECKPOINT}"
        ).start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def replay(
        self, history_df: DataFrame, sequence_col: str, num_batches: int = 2
    ) -> DataFrame:
        """Replay a static table as a stream in ``sequence_col`` order and return the result.

        The file source orders files by modification time rather than content, so each batch is
        written to the job's inbox and processed before the next is written. Subsequent calls
        resume after the highest ``sequence_col`` value in the inbox.
        """
        inbox = f"{self.folder}/{INBOX}"
        stream_reader = self.spark.readStream.schema(history_df.schema).option(
            "recursiveFileLookup", True
        )
        if filesystem.exists(self.spark, inbox):
            self.drain(stream_reader.parquet(inbox))
            batch_reader = self.spark.read.schema(history_df.schema).option(
                "recursiveFileLookup", True
            )
            [(max_sequence,)] = (
                batch_reader.parquet(inbox).agg(F.max(sequence_col)).collect()
            )
            history_df = (
                history_df
                if max_sequence is None
                else history_df.where(F.col(sequence_col) > max_sequence)
            )

        for name, batch_df in split_into_range_batches(
            history_df, sequence_col, num_batches
        ).items():
            with filesystem.appearing_folder(self.spark, inbox, name) as folder:
                batch_df.write.parquet(folder)
            self.start(stream_reader.parquet(inbox)).awaitTermination()
        return self.result()

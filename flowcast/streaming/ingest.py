"""Streaming ingestion of raw passage lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.schemas import SERIES_SCHEMA, TABLE_SCHEMAS
from flowcast.sources.lines import number_lines, stream_raw_lines
from flowcast.sources.readers import ACCEPTED, PASSAGE_LAYOUT, REJECTED
from flowcast.sources.stored_table import StoredTable
from flowcast.sources.workspace import cached
from flowcast.streaming.feed_job import MicroBatchJob

# Size of the line ID range reserved for each micro-batch of files.
LINE_IDS_PER_BATCH = 2**40


class PassageLoader(MicroBatchJob):
    """Appends accepted lines to a typed passages table and rejected lines to a quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"line_id BIGINT, file_name STRING, pass_time TIMESTAMP_NTZ, {SERIES_SCHEMA}"
        self.passages = StoredTable(
            spark, f"{folder}/passages", schema, "date(pass_time)"
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", TABLE_SCHEMAS["passage_lines"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = PASSAGE_LAYOUT.parse(stream_df)
        return parsed_df.withColumn(
            "line", F.when(F.col("status") == REJECTED, F.col("line"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.passages.append(batch_df.where(F.col("status") == ACCEPTED), batch_id)
            self.quarantine.append(
                batch_df.where(F.col("status") == REJECTED), batch_id
            )

    def result(self) -> DataFrame:
        """Summarize the loaded passages by area and passage date."""
        grouped = self.passages.read().groupBy(
            "area_id", F.to_date("pass_time").alias("pass_date")
        )
        return grouped.agg(
            F.expr("count(*) AS n"),
            F.expr("count(DISTINCT file_name) AS n_files"),
            F.expr("min(pass_time) AS first_pass"),
            F.expr("max(pass_time) AS last_pass"),
        )


class PassageFileLoader(PassageLoader):
    """A ``PassageLoader`` that streams from a directory of CSV files, not a table of lines."""

    def feed(self, passage_folder: str) -> DataFrame:
        """Read the directory as a stream. Files must be placed in it atomically."""
        return stream_raw_lines(self.spark, passage_folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        line_id = F.col("line_id") + batch_id * LINE_IDS_PER_BATCH
        super().process(
            super().prepare(number_lines(batch_df).withColumn("line_id", line_id)),
            batch_id,
        )

"""Running counts over a stream of passages.

Each micro-batch is aggregated independently and appended. The partial counts are summed on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.clock import add_minutes, window_end
from flowcast.functions.numeric import all_present
from flowcast.operators.counting import aggregate_by_window, count_by_window
from flowcast.schemas import (
    ENTRY,
    EXIT,
    SERIES,
    TABLE_SCHEMAS,
    WINDOW_DATE,
    WINDOW_KEYS,
    WINDOW_MINUTES,
    WINDOW_SCHEMA,
)
from flowcast.sources.stored_table import StoredTable, sum_by_keys
from flowcast.streaming.feed_job import MicroBatchJob

# Delay between the end of a window and the publication of its count.
PUBLISHING_DELAY_MINUTES = 20

_SUM_BY_WINDOW = sum_by_keys(*WINDOW_KEYS)


class WindowCounts(MicroBatchJob):
    """Counts vehicles per tollgate, direction and 20-minute window."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{WINDOW_SCHEMA}, volume BIGINT"
        self.counts = StoredTable(
            spark, f"{folder}/counts", schema, WINDOW_DATE, _SUM_BY_WINDOW
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*SERIES, "pass_time").where("pass_time IS NOT NULL")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(count_by_window(batch_df).drop("window_end"), batch_id)

    def result(self) -> DataFrame:
        end_col = window_end("window_start").alias("window_end")
        return self.counts.read().select(*WINDOW_KEYS, end_col, "volume")


class LatePassages(MicroBatchJob):
    """Tracks each window's count at its publishing deadline and stores late-arriving passages."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{WINDOW_SCHEMA}, n_on_time BIGINT, n_late BIGINT"
        self.counts = StoredTable(
            spark, f"{folder}/counts", schema, WINDOW_DATE, _SUM_BY_WINDOW
        )
        self.late = StoredTable(
            spark, f"{folder}/late_passages", TABLE_SCHEMAS["passages"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        end_col = F.window("pass_time", f"{WINDOW_MINUTES} minutes")["end"]
        deadline = add_minutes(end_col, PUBLISHING_DELAY_MINUTES)
        valid_df = stream_df.where("pass_time IS NOT NULL")
        return valid_df.withColumn("is_late", F.col("received_at") >= deadline)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late.append(batch_df.where("is_late"), batch_id)
        agg_exprs = [
            F.expr("count_if(NOT is_late) AS n_on_time"),
            F.expr("count_if(is_late) AS n_late"),
        ]
        self.counts.append(
            aggregate_by_window(batch_df, "pass_time", SERIES, agg_exprs), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class RollingHourCounts(MicroBatchJob):
    """Counts vehicles per tollgate over 60-minute windows that slide every 20 minutes."""

    GATE = ("area_id", "tollgate_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "area_id BIGINT, tollgate_id INT, span_start TIMESTAMP_NTZ, "
            "volume BIGINT, n_entries BIGINT, n_exits BIGINT"
        )
        sum_by_span = sum_by_keys(*self.GATE, "span_start")
        self.loads = StoredTable(
            spark, f"{folder}/loads", schema, "date(span_start)", sum_by_span
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(all_present(["pass_time", "tollgate_id"]))
        return valid_df.select(*self.GATE, "direction", "pass_time")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.expr("count(*) AS volume"),
            F.expr(f"count_if(direction = {ENTRY}) AS n_entries"),
            F.expr(f"count_if(direction = {EXIT}) AS n_exits"),
        ]
        # Pre-aggregate so the 3x sliding-window expansion applies to counts, not raw passages.
        tumbling_df = aggregate_by_window(batch_df, "pass_time", self.GATE, agg_exprs)
        sliding_window = F.window(
            "window_start", "60 minutes", f"{WINDOW_MINUTES} minutes"
        )
        sliding_df = tumbling_df.withColumn("span_start", sliding_window["start"]).drop(
            "window_start"
        )
        self.loads.append(sliding_df, batch_id)

    def result(self) -> DataFrame:
        return self.loads.read()

"""Incremental lag features that are recomputed when late counts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.clock import minute_of_day
from flowcast.functions.numeric import all_present
from flowcast.operators.lags import (
    PREVIOUS_WINDOW_LAG,
    SAME_SLOT_LAG,
    SLOT_COLUMN,
    last_per_slot,
    with_lags,
)
from flowcast.operators.lookup import join_lookup
from flowcast.operators.ordered import Lag
from flowcast.operators.tasks import repartition_if_large
from flowcast.schemas import SERIES, WINDOW_KEYS, WINDOW_SCHEMA
from flowcast.sources.stored_table import StoredTable, latest_by_keys
from flowcast.sources.workspace import materialize
from flowcast.streaming.feed_job import MicroBatchJob

_COUNT_SCHEMA = f"count_id BIGINT, {WINDOW_SCHEMA}, volume BIGINT"
_LAG_SCHEMA = (
    "volume_prev_window BIGINT, volume_prev_slot BIGINT, prev_slot_start TIMESTAMP_NTZ"
)
_EPOCH_DAY_SQL = "unix_date(date(window_start))"
_PREV_SLOT_START_LAG = Lag("window_start", "prev_slot_start", within=SLOT_COLUMN)


def _get_new_or_changed_rows(
    df: DataFrame, stored_df: DataFrame, max_rows: int
) -> DataFrame:
    """Return rows that are new or differ from ``stored_df``. ``max_rows`` bounds the input size."""
    row_struct = F.struct(*stored_df.columns)
    before_df = repartition_if_large(stored_df, ["count_id"], max_rows).select(
        "count_id", row_struct.alias("_before")
    )
    joined_df = repartition_if_large(df, ["count_id"], max_rows).join(
        before_df, "count_id", "left"
    )
    return joined_df.where(~row_struct.eqNullSafe(F.col("_before"))).drop("_before")


class LagFeatures(MicroBatchJob):
    """Maintains previous-window and same-slot lags as if all counts arrived in event-time order.

    A micro-batch affects only the series it contains, from each series' earliest day in the batch
    onward. Those days are recomputed, and only new or changed rows are upserted. From earlier
    days, only the last count in each slot is needed. That count is either referenced by the lag
    columns of a later stored row or is the latest in its slot, which a small state table tracks.
    Earlier partitions are therefore never scanned, however long a gap in the data is.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_COUNT_SCHEMA}, {_LAG_SCHEMA}, version BIGINT"
        self._current = latest_by_keys("count_id")
        self.lags = StoredTable(
            spark, f"{folder}/lags", schema, _EPOCH_DAY_SQL, self._current
        )
        self._ends = StoredTable(
            spark, f"{folder}/slot_ends", _COUNT_SCHEMA, combine=last_per_slot
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(all_present(WINDOW_KEYS)).select(
            "count_id", *WINDOW_KEYS, "volume"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = F.expr(f"min({_EPOCH_DAY_SQL}) AS since"), F.expr("count(*) AS n")
        series_df = materialize(batch_df.groupBy(*SERIES).agg(*agg_exprs))
        totals_df = series_df.selectExpr("count(*)", "min(since)", "sum(n)")
        [(n_series, first_day, n_new)] = totals_df.collect()
        if not n_series:
            return

        def join_affected_series(df: DataFrame) -> DataFrame:
            return join_lookup(df, series_df.drop("n"), SERIES, max_rows=n_series)

        is_recent = F.expr(f"{_EPOCH_DAY_SQL} >= since")
        changes_df = self.lags.changes(
            [day for day in self.lags.parts() if int(day) >= first_day]
        )
        versions_df = join_affected_series(changes_df).where(is_recent)
        n_rows = n_new + versions_df.count()
        recent_df = self._current(
            repartition_if_large(versions_df, ["count_id"], n_rows)
        ).drop("since", "version")
        referenced_df = recent_df.selectExpr(
            *SERIES, "prev_slot_start AS window_start", "volume_prev_slot AS volume"
        )
        slot_state_df = last_per_slot(join_affected_series(self._ends.changes()))
        lookback_df = join_affected_series(
            slot_state_df.unionByName(referenced_df, allowMissingColumns=True)
        ).where(~is_recent)
        counts_df = batch_df.unionByName(
            recent_df.select(batch_df.columns)
        ).unionByName(lookback_df.drop("since", "count_id"), allowMissingColumns=True)

        lagged_df = with_lags(
            materialize(counts_df),
            [PREVIOUS_WINDOW_LAG, SAME_SLOT_LAG, _PREV_SLOT_START_LAG],
        )
        recomputed_df = lagged_df.where("count_id IS NOT NULL").select(
            recent_df.columns
        )
        changed_df = _get_new_or_changed_rows(recomputed_df, recent_df, n_rows)
        # Commit the lags first, because they depend on the slot state from before this batch.
        self.lags.append(changed_df.withColumn("version", F.lit(batch_id)), batch_id)
        with_slot_df = batch_df.withColumn(SLOT_COLUMN, minute_of_day("window_start"))
        self._ends.append(
            repartition_if_large(with_slot_df, [*SERIES, SLOT_COLUMN], n_new), batch_id
        )

    def result(self) -> DataFrame:
        return self.lags.read().drop("prev_slot_start", "version")

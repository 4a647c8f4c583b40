"""Incrementally loaded tables that ingest new batches without reprocessing earlier ones.

Loads are idempotent and atomic: repeating a completed load is a no-op, and an interrupted load
leaves the table unchanged.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.numeric import all_present
from flowcast.operators.counting import aggregate_by_window
from flowcast.operators.lags import last_per_slot, with_lags
from flowcast.operators.scaling import BOUNDS_SCHEMA, Bounds, fit_minmax_bounds
from flowcast.plans import features
from flowcast.schemas import (
    LABEL,
    LAGS,
    MEASURES,
    SCALED_COLUMNS,
    SERIES,
    WINDOW_DATE,
    WINDOW_KEYS,
    WINDOW_SCHEMA,
    double_columns_ddl,
)
from flowcast.session import run_concurrently
from flowcast.sources.stored_table import StoredTable
from flowcast.sources.workspace import materialize, scratch_scope


def list_delivery_dates(passages: DataFrame) -> list[date]:
    """Return the sorted, distinct dates on which passages were received, one per delivery."""
    return sorted(
        day for (day,) in passages.select(F.to_date("received_at")).distinct().collect()
    )


class PassageCounts:
    """Window counts updated incrementally from daily deliveries of new and late-arriving passages."""

    def __init__(self, spark: SparkSession, folder: str):
        metrics_ddl = (
            "volume BIGINT, n_deliveries BIGINT, last_received_at TIMESTAMP_NTZ"
        )
        self.table = StoredTable(
            spark, folder, f"{WINDOW_SCHEMA}, {metrics_ddl}", WINDOW_DATE
        )

    def merge(
        self, passages: DataFrame, delivery_dates: Sequence[date] | None = None
    ) -> None:
        """Merge the deliveries for the given dates (default: all), skipping those already merged.

        A delivery must be complete when it is merged. Only the date partitions that its passages
        fall in are rewritten.
        """
        requested_dates = (
            list_delivery_dates(passages) if delivery_dates is None else delivery_dates
        )
        new_batches = sorted(
            {day.isoformat() for day in requested_dates} - self.table.batches()
        )
        if not new_batches:
            return
        # The range predicate lets the scan skip files from other days.
        in_range = (
            f"received_at >= TIMESTAMP_NTZ '{new_batches[0]}' "
            f"AND received_at < TIMESTAMP_NTZ '{new_batches[-1]}' + INTERVAL 1 DAY"
        )
        received = passages.where(in_range).withColumn(
            "delivery", F.to_date("received_at")
        )
        counts = aggregate_by_window(
            received.where(
                F.col("delivery").isin([date.fromisoformat(day) for day in new_batches])
            ),
            "pass_time",
            [*SERIES, "delivery"],
            [
                F.expr("count(*) AS volume"),
                F.expr("max(received_at) AS last_received_at"),
            ],
        )
        updates = counts.drop("delivery").withColumn("n_deliveries", F.lit(1))
        self.table.merge(updates, self._add_up, *new_batches)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*WINDOW_KEYS).agg(
            F.expr("sum(volume) AS volume"),
            F.expr("sum(n_deliveries) AS n_deliveries"),
            F.expr("max(last_received_at) AS last_received_at"),
        )


class CurrentVolumes:
    """Counts deduplicated by series and window, keeping the highest ``count_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{WINDOW_SCHEMA}, count_id BIGINT, volume BIGINT"
        self.table = StoredTable(spark, f"{folder}/counts", schema, WINDOW_DATE)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", schema)

    def load(self, counts: DataFrame, batch_id: str) -> None:
        """Upsert a batch of counts, quarantining incomplete and negative ones."""
        is_valid = all_present([*WINDOW_KEYS, "volume"]) & (F.col("volume") >= 0)
        self.quarantine.append(counts.where(~is_valid), batch_id)
        self.table.merge(counts.where(is_valid), self._latest, batch_id)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return df.groupBy(*WINDOW_KEYS).agg(
            F.expr("max(count_id) AS count_id"),
            F.expr("max_by(volume, count_id) AS volume"),
        )


class FeatureStore:
    """A feature table appended one period at a time and scaled with the first period's bounds.

    Each append also stores the latest joined row per series and slot. The next period computes
    its lags from this state, so appending never reads earlier examples.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        keys_ddl = f"count_id BIGINT, obs_id BIGINT, {WINDOW_SCHEMA}"
        example_schema = f"{keys_ddl}, {double_columns_ddl((*MEASURES, *LAGS, LABEL))}"
        self.table = StoredTable(spark, f"{folder}/features", example_schema)
        self._ends = StoredTable(
            spark, f"{folder}/slot_ends", f"period INT, {keys_ddl}, volume BIGINT"
        )
        self._bounds = StoredTable(spark, f"{folder}/bounds", BOUNDS_SCHEMA)

    def bounds(self) -> Bounds:
        return Bounds.from_table(self._bounds.read())

    def rows(self, period: int) -> DataFrame:
        """Read the stored examples for one period."""
        return self.table.read_batch(str(period))

    def append(self, period: int, counts: DataFrame, weather: DataFrame) -> None:
        """Append a period. Periods are numbered from 0 and must be appended in order."""
        batch_id = str(period)
        committed_batches = self.table.batches() & self._ends.batches()
        if batch_id in committed_batches:
            return
        if period != len(committed_batches):
            raise ValueError(f"Period {len(committed_batches)} is next, not {period}")

        with scratch_scope(self._spark):
            joined = materialize(features.join_counts_with_weather(counts, weather))
            history = joined.withColumn("period", F.lit(period))
            if period == 0:
                fitted_bounds = fit_minmax_bounds(joined, SCALED_COLUMNS)
                self._bounds.append(fitted_bounds.to_table(self._spark), batch_id)
            else:
                # These rows have no measures, so they feed the lags and are then dropped as incomplete.
                lag_state = self._ends.read_batch(str(period - 1))
                history = history.unionByName(lag_state, allowMissingColumns=True)

            order_by = ["period", *features.PAIR_ORDER]
            run_concurrently(
                self._spark,
                lambda: self._ends.append(last_per_slot(history, order_by), batch_id),
                lambda: self.table.append(self._examples(history, order_by), batch_id),
            )

    def _examples(self, history: DataFrame, order_by: Sequence[str]) -> DataFrame:
        unscaled = features.drop_incomplete(with_lags(history, order=order_by))
        return features.scaled_features(unscaled, self.bounds()).rows

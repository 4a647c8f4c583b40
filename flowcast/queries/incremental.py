"""Queries that load tables incrementally, one batch at a time."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.operators.batches import split_into_range_batches
from flowcast.plans.incremental import (
    CurrentVolumes,
    FeatureStore,
    PassageCounts,
    list_delivery_dates,
)
from flowcast.queries import inputs, resolve_output_path
from flowcast.sources.tables import load_table


def merge_late_passages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge daily deliveries in two batches, oldest first, and return the stored window counts."""
    passages = load_table(spark, data_dir, "passages")
    counts = PassageCounts(spark, resolve_output_path(spark, output))
    delivery_dates = list_delivery_dates(passages)
    midpoint = len(delivery_dates) // 2
    for batch_dates in (delivery_dates[:midpoint], delivery_dates[midpoint:]):
        counts.merge(passages, batch_dates)
    return counts.table.read()


def upsert_volume_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert counts in two batches and return the latest count for each series and window."""
    volumes = CurrentVolumes(spark, resolve_output_path(spark, output))
    batches = split_into_range_batches(
        load_table(spark, data_dir, "volumes"), "count_id", 2
    )
    for batch_name, counts in batches.items():
        volumes.load(counts, batch_name)
    return volumes.table.read()


def append_new_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the test examples to the feature store and return them; lags use stored history."""
    store = FeatureStore(spark, resolve_output_path(spark, output))
    store.append(0, *inputs.load_training_period(spark, data_dir))
    store.append(1, *inputs.load_test_period(spark, data_dir))
    return store.rows(1)

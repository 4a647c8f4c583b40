"""Test that incremental loads give the same tables regardless of batching, replays or crashes."""

from functools import partial

import pytest

from flowcast.operators.batches import split_into_range_batches
from flowcast.plans.incremental import (
    CurrentVolumes,
    FeatureStore,
    PassageCounts,
    list_delivery_dates,
)
from flowcast.queries import counts_sql, features_sql, incremental_sql, inputs
from flowcast.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    retry_after_crashes,
    crash_before_each_commit,
)


def test_overlapping_and_interrupted_runs_count_each_delivery_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    failed_commits = crash_before_each_commit(monkeypatch)
    passages = load_table(spark, awkward_dir, "passages")
    delivery_dates = list_delivery_dates(passages)
    for run_dates in (delivery_dates[:1], delivery_dates[:3], delivery_dates[:3], None):
        counts = PassageCounts(spark, str(tmp_path))
        retry_after_crashes(partial(counts.merge, passages, run_dates))
    assert len(failed_commits) == 3
    assert_matches_sql(counts.table.read(), awkward_dir, incremental_sql.MERGED_COUNTS)


def test_upsert_keeps_latest_count_regardless_of_batch_order(
    spark, awkward_dir, tmp_path, monkeypatch
):
    crash_before_each_commit(monkeypatch)
    volumes = CurrentVolumes(spark, str(tmp_path))
    batches = split_into_range_batches(
        load_table(spark, awkward_dir, "volumes"), "count_id", 3
    )
    for batch_id in [*reversed(batches), *batches]:
        retry_after_crashes(partial(volumes.load, batches[batch_id], batch_id))

    assert_matches_sql(volumes.table.read(), awkward_dir, incremental_sql.LATEST_COUNTS)
    rejected_sql = f"SELECT count_id FROM volumes WHERE NOT ({counts_sql.COMPLETE_COUNT}) OR volume < 0"
    assert_matches_sql(
        volumes.quarantine.read().select("count_id"), awkward_dir, rejected_sql
    )


def test_appending_period_preserves_existing_rows_and_bounds(
    spark, awkward_dir, tmp_path, monkeypatch
):
    crash_before_each_commit(monkeypatch)
    store = FeatureStore(spark, str(tmp_path))
    periods = [
        inputs.load_training_period(spark, awkward_dir),
        inputs.load_test_period(spark, awkward_dir),
    ]
    with pytest.raises(ValueError, match="Period 0 is next"):
        store.append(1, *periods[1])
    for period_index in (0, 1, 1):
        retry_after_crashes(partial(store.append, period_index, *periods[period_index]))

    expected_sql = f"{features_sql.TRAINING_EXAMPLES} UNION ALL {incremental_sql.APPENDED_EXAMPLES}"
    assert_matches_sql(store.table.read(), awkward_dir, expected_sql)
    assert_matches_sql(store.bounds().to_table(spark), awkward_dir, features_sql.BOUNDS)

"""Large shuffles use more partitions without changing the results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.operators.lookup import join_null_safe, join_salted
from flowcast.operators.ordered import OrderedRows
from flowcast.operators.ranking import interpolated_quantiles
from flowcast.operators.tasks import MAX_TASK_SETTING
from flowcast.streaming.lags import LagFeatures
from tests.support import assert_rows, get_executed_plan, settings


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {MAX_TASK_SETTING: "100"}):
        yield


def get_max_partition_size(df):
    return max(
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_window_partitions_scale_with_row_count(spark):
    df = spark.range(3_000).selectExpr("id", "id % 1000 AS area_id")
    numbered_df = (
        OrderedRows.of(df, ["area_id"], ["id"]).number("position", "size").rows()
    )
    assert get_executed_plan(numbered_df).count("Exchange") == 1
    assert get_max_partition_size(numbered_df) < 200
    assert_rows(numbered_df, [(i, i % 1000, i // 1000, 3) for i in range(3_000)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "key", ["nullif(id, 0)", "if(id % 3 = 0, NULL, id)"], ids=["even", "hot"]
)
def test_salted_join_partitions_scale_with_row_count(spark, key, how):
    df = spark.range(3_000, numPartitions=10).selectExpr("id", f"{key} AS area_id")
    lookup_df = spark.range(0, 3_000, 2).selectExpr(
        "int(nullif(id, 0)) AS area_id", "id AS level"
    )
    joined_df = join_salted(df, lookup_df, ["area_id"], how)
    assert get_executed_plan(joined_df).count("Exchange") == 2
    assert joined_df.rdd.getNumPartitions() == 30
    assert_rows(joined_df, join_null_safe(df, lookup_df, ["area_id"], how).collect())


def test_sort_based_quantiles_are_exact_with_ties_in_split_group(spark, tiny_blocks):
    value_expr = (
        "double(CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE sin(id) END) AS value"
    )
    df = spark.range(2_000).selectExpr(
        "if(id < 1200, NULL, id DIV 40) AS area_id", value_expr
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.95}
    values_by_area = {}
    for area, value in df.dropna(subset="value").collect():
        values_by_area.setdefault(area, []).append(value)
    expected = [
        (area, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for area, values in values_by_area.items()
    ]
    actual_df = interpolated_quantiles(
        df, "value", ["area_id"], probabilities, "n", mostly_distinct=True
    )
    assert_rows(actual_df, expected)


def test_large_batch_of_late_counts_is_spread_across_partitions(
    spark, tmp_path, monkeypatch
):
    counts_df = spark.range(4_000).selectExpr(
        "id AS count_id",
        "id DIV 4 AS area_id",
        "1 AS tollgate_id",
        "0 AS direction",
        "make_timestamp_ntz(2025, 1, 1 + int(id % 4), 8, 0, 0) AS window_start",
        "id AS volume",
    )
    job = LagFeatures(spark, str(tmp_path))
    written_row_counts = []
    original_append = job.lags.append

    def spy_append(df, batch_id):
        assert get_max_partition_size(df) < 150
        written_row_counts.append(df.count())
        original_append(df, batch_id)

    monkeypatch.setattr(job.lags, "append", spy_append)
    for batch_id in (0, 1):
        job.process(
            job.prepare(counts_df.where(f"count_id % 2 = {batch_id}")), batch_id
        )
    assert written_row_counts == [2_000, 3_000]
    assert get_max_partition_size(job.result()) < 150
    lags_df = job.result().select("count_id", "volume_prev_window", "volume_prev_slot")
    assert_rows(lags_df, [(i, *[i - 1 if i % 4 else None] * 2) for i in range(4_000)])

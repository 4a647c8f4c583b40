"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest
from pyspark.sql import functions as F

from flowcast.operators.joins import join_weather
from flowcast.operators.lookup import join_lookup, join_null_safe, join_salted
from flowcast.operators.repair import clean_weather
from flowcast.plans.features import join_counts_with_weather
from flowcast.queries import counts, features, files, scoring, weather
from flowcast.queries.inputs import load_training_period
from flowcast.sources.workspace import materialize
from tests.support import assert_rows, get_executed_plan, settings


def count_shuffles(plan):
    return plan.count("Exchange hashpartitioning")


def test_window_count_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, small_dir
):
    plan = get_executed_plan(counts.count_by_window(spark, small_dir))
    assert count_shuffles(plan) == 1
    assert "partial_count" in plan and "PushedFilters: [IsNotNull(pass_time)]" in plan
    assert "remark" not in plan


def test_band_join_uses_sort_merge_equi_join(spark, small_dir):
    assert "SortMergeJoin [area_id" in get_executed_plan(
        weather.join_weather(spark, small_dir)
    )


def test_lags_share_one_shuffle_and_avoid_python_udfs(spark, small_dir):
    plan = get_executed_plan(features.build_features(spark, small_dir))
    join_plan = get_executed_plan(
        join_counts_with_weather(*load_training_period(spark, small_dir))
    )
    assert count_shuffles(plan) == count_shuffles(join_plan) + 1
    assert "Python" not in plan and "SinglePartition" not in plan


def test_wind_imputation_sorts_once(spark, small_dir):
    assert (
        get_executed_plan(weather.repair_wind_direction(spark, small_dir)).count(
            "Sort ["
        )
        == 1
    )


def test_global_lag_partitions_by_block(spark, medium_dir):
    plan = get_executed_plan(counts.lag_previous_window_global(spark, medium_dir))
    main_plan, _ = plan.split("BroadcastExchange")
    assert "direct_shuffle_partition_id(_block" in main_plan
    assert "SinglePartition" not in main_plan


@pytest.mark.parametrize("query", [features.split_exact, scoring.predict_mlp])
def test_row_wise_queries_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, small_dir))


def test_all_networks_are_scored_in_one_pass(spark, small_dir):
    plan = get_executed_plan(scoring.model_errors(spark, small_dir))
    assert (plan.count("ArrowEvalPython"), plan.count("FileScan")) == (1, 1)


def test_filter_does_not_duplicate_line_parsing(spark, small_dir):
    parsed_df = files.read_volume_files(spark, small_dir)
    assert (
        get_executed_plan(
            parsed_df.where("hour(window_start) = 7 AND volume > 0")
        ).count("split(")
        == 1
    )


@pytest.mark.parametrize("join", ["band", "unsalted lookup"])
def test_aqe_splits_skewed_join_key(spark, small_dir, no_broadcast, join):
    volumes_df, weather_df = load_training_period(spark, small_dir)
    [(hot_id,)] = (
        volumes_df.where("window_start IS NOT NULL").agg(F.min("count_id")).collect()
    )
    copy_index = F.explode(F.expr(f"sequence(1, IF(count_id = {hot_id}, 100000, 1))"))
    skewed_df = materialize(volumes_df.withColumn("copy", copy_index).repartition(8))
    if join == "band":
        joined_df = join_weather(skewed_df, clean_weather(weather_df))
    else:
        lookup_df = materialize(skewed_df.groupBy("count_id").count()).hint("merge")
        joined_df = join_null_safe(skewed_df, lookup_df, ["count_id"], "inner")

    # Scale the cluster's skew join thresholds down to the size of this table.
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, thresholds):
        joined_df.toArrow()
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


def test_hot_lookup_key_is_distributed_without_aqe(spark, no_broadcast):
    df = spark.range(64_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, NULL, id) AS area_id"
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "48",
    }
    with settings(spark, no_aqe_conf):
        joined_df = join_lookup(df, df.groupBy("area_id").count(), ["area_id"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 64_000 / 8


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 8 ELSE nullif(id % 11, 0) END AS area_id"
    )
    df = spark.range(300, numPartitions=5).selectExpr("id", key_expr)
    lookup_df = spark.sql(
        "FROM VALUES (7, 'a'), (7, 'b'), (NULL, 'c'), (2, 'd') t(area_id, name)"
    )
    expected = join_null_safe(df, lookup_df, ["area_id"], how).collect()
    salted_df = join_salted(df, lookup_df, ["area_id"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert_rows(salted_df, expected)

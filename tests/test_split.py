import math

import pytest
from pyspark.sql import functions as F

from flowcast.operators import split
from flowcast.queries import features
from tests.support import run_sql


def collect_training_ids(df, column="id"):
    return {row[column] for row in df.where("split = 'train'").collect()}


@pytest.mark.parametrize(
    ("size", "expected"), [(0, 0), (1, 1), (2, 2), (7, 6), (10, 8), (9999, 7999)]
)
def test_exact_split_sizes(spark, size, expected):
    split_df = split.split_exact(spark.range(size), ["id"])
    assert (split_df.count(), len(collect_training_ids(split_df))) == (size, expected)


def test_exact_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    train_ids = collect_training_ids(split.split_exact(df, ["id"]))
    assert train_ids == collect_training_ids(
        split.split_exact(df.repartition(7, -F.col("id")), ["id"])
    )
    assert train_ids != collect_training_ids(split.split_exact(df, ["id"], seed=7))


def test_subdividing_boundary_bucket_gives_same_split(spark, monkeypatch):
    df = spark.range(50_000)
    train_ids = collect_training_ids(split.split_exact(df, ["id"]))
    monkeypatch.setattr(split, "MAX_BORDER_ROWS", 1)
    assert train_ids == collect_training_ids(split.split_exact(df, ["id"]))


def test_exact_split_rejects_all_duplicate_keys(spark):
    duplicates_df = spark.range(2 * split.MAX_BORDER_ROWS).selectExpr(
        "least(id, 0) AS id"
    )
    with pytest.raises(ValueError, match="do not tell the rows apart"):
        split.split_exact(duplicates_df, ["id"])


def test_groups_are_split_independently(spark, tiny_blocks):
    df = spark.range(510).selectExpr(
        "id", "IF(id < 3, 0, IF(id < 10, 1, NULL)) AS area"
    )
    train_ids = collect_training_ids(split.split_exact_by_group(df, ["area"], ["id"]))
    group_dfs = [df.where(F.col("area").eqNullSafe(area)) for area in (0, 1, None)]
    per_group_ids = [
        collect_training_ids(split.split_exact(group_df, ["id"]))
        for group_df in group_dfs
    ]
    assert train_ids == set().union(*per_group_ids)


def test_approx_split_is_stable_when_rows_are_added(spark):
    ids_before = collect_training_ids(split.split_approx(spark.range(500), ["id"]))
    ids_after = collect_training_ids(split.split_approx(spark.range(900), ["id"]))
    assert ids_before == {row_id for row_id in ids_after if row_id < 500}


@pytest.mark.parametrize("query", [features.split_exact, features.split_approx])
def test_splits_are_unbiased_across_subsets(spark, medium_dir, query):
    train_ids = collect_training_ids(query(spark, medium_dir), "example_id")
    subset_clauses = [
        "",
        "ORDER BY 1 LIMIT 500",
        "WHERE example_id % 2 = 0",
        "WHERE volume > 0.3",
    ]
    for clause in subset_clauses:
        ids = run_sql(medium_dir, f"FROM feature_rows {clause}")[
            "example_id"
        ].to_pylist()
        assert (
            abs(len(train_ids.intersection(ids)) - 0.8 * len(ids))
            <= 2 * math.sqrt(len(ids)) + 1
        )

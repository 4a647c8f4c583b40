"""Tests that splitting groups into blocks preserves results and distributes skewed keys."""

from datetime import datetime
from itertools import groupby

from hypothesis import HealthCheck, given, settings, strategies
from pyspark.sql import functions as F

from flowcast.operators.ordered import Lag, OrderedRows
from flowcast.sources.tables import create_small_dataframe
from tests import support
from tests.support import assert_rows, get_executed_plan

SCHEMA = "key INT, time TIMESTAMP_NTZ, slot INT, value BIGINT, id INT"
TIMES = [
    None,
    datetime(2025, 3, 30, 2),
    datetime(2025, 3, 30, 2, 0, 0, 1),
    datetime(2025, 4, 1),
]
PREVIOUS_ID_LAG = Lag("id", "previous")

tables = strategies.lists(
    strategies.tuples(
        strategies.sampled_from([1, 1, 1, 2, None]),
        strategies.sampled_from(TIMES),
        strategies.sampled_from([0, 1, None]),
        strategies.one_of(strategies.none(), strategies.integers(0, 99)),
    ),
    min_size=12,
    max_size=60,
)


def compute_brute_force(rows):
    def sort_key(row):
        key, time, _, _, row_id = row
        return key is not None, key, time is not None, time, row_id

    for _, group_rows in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        group = list(group_rows)
        values = [row[3] for row in group]
        for i, row in enumerate(group):
            same_slot = [other[3] for other in group[:i] if other[2] == row[2]]
            preceding = [value for value in values[:i] if value is not None]
            following = [value for value in values[i + 1 :] if value is not None]
            lags = [None, *values[:i]][-1], [None, *same_slot][-1]
            yield *row, *lags, [None, *preceding][-1], [*following, None][0], i, len(
                group
            )


def compute_with_spark(spark, rows):
    return (
        OrderedRows.of(
            create_small_dataframe(spark, rows, SCHEMA), ["key"], ["time", "id"]
        )
        .lag(Lag("value", "previous"), Lag("value", "previous_in_slot", within="slot"))
        .nearest("value", "before", "after")
        .number("position", "size")
    )


@given(tables)
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
def test_generated_tables_match_brute_force(spark, tiny_blocks, table):
    rows = [(*row, row_id) for row_id, row in enumerate(table)]
    assert_rows(compute_with_spark(spark, rows).rows(), compute_brute_force(rows))


def test_values_propagate_across_all_null_blocks_without_broadcast(
    spark, tiny_blocks, no_broadcast
):
    rows = [
        (1, TIMES[1], row_id % 2, {3: 7, 90: 8}.get(row_id), row_id)
        for row_id in range(100)
    ]
    ordered = compute_with_spark(spark, rows)
    assert ordered.blocks > 10
    assert "Broadcast" not in get_executed_plan(ordered.rows())
    assert_rows(ordered.rows(), compute_brute_force(rows))


def test_lag_ignores_filtered_out_rows(spark, tiny_blocks):
    df = spark.range(200)
    filtered = (
        OrderedRows.of(df, [], ["id"]).where(F.expr("id % 50 = 0")).lag(PREVIOUS_ID_LAG)
    )
    assert_rows(filtered.rows(), [(0, None), (50, 0), (100, 50), (150, 100)])


def test_balanced_groups_are_not_split(spark):
    df = spark.range(200_000).selectExpr("id % 500 AS key", "id")
    ordered = OrderedRows.of(df, ["key"], ["id"]).lag(PREVIOUS_ID_LAG)
    assert ordered.blocks == 0
    assert "Join" not in get_executed_plan(ordered.rows())


def test_hot_key_is_distributed_across_partitions(spark):
    num_rows = 300_000
    df = spark.range(num_rows).selectExpr(
        "IF(id % 10 < 9, 0, id) AS key", "7 AS time", "id"
    )
    lagged_df = OrderedRows.of(df, ["key"], ["time", "id"]).lag(PREVIOUS_ID_LAG).rows()
    # AQE would coalesce partitions this small, hiding how the rows were distributed.
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partitions = (
            lagged_df.groupBy(F.spark_partition_id())
            .agg(F.count("previous").alias("n"))
            .collect()
        )
    assert sum(partition.n for partition in partitions) == 0.9 * num_rows - 1
    assert max(partition.n for partition in partitions) < 0.5 * num_rows

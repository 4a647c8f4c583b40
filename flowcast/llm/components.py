"""Distributed connected components for graphs of any size.

Large-star and small-star steps alternate until every component is a star rooted at its minimum node
(Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014). Each step is an aggregation
and a join, so the neighbours of a high-degree node are never collected into a list. The edges are
materialized to shared storage after each step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.tables import MaterializedTable, materialize


def _find_min_parents(edges: MaterializedTable) -> MaterializedTable:
    return materialize(edges.rows.groupBy("node").agg(F.min("parent").alias("least")))


def connected_components(edges: DataFrame) -> MaterializedTable:
    """Map each non-root ``node`` to its ``parent``, the minimum node of its component.

    ``edges`` has two columns of node ids, in either order.
    """
    endpoints = [
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    ]
    forest = materialize(edges.select(*endpoints).where("node != parent").distinct())
    while True:
        min_parents = _find_min_parents(forest)
        grandparents = min_parents._replace(
            rows=min_parents.rows.toDF("parent", "least")
        )
        with_grandparents = grandparents.join_to(forest.rows, ["parent"], "left")
        if (
            min_parents.size == forest.size
            and with_grandparents.where("least IS NOT NULL").count() == 0
        ):
            return forest
        forest = materialize(
            with_grandparents.selectExpr(
                "node", "nvl(least, parent) AS parent"
            ).distinct()
        )

        if min_parents.size < forest.size:
            with_min_parents = _find_min_parents(forest).join_to(forest.rows, ["node"])
            small_star_edges = with_min_parents.selectExpr(
                "if(parent = least, node, parent)", "least"
            )
            forest = materialize(small_star_edges.toDF("node", "parent").distinct())

"""Distributed connected components, without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.frames import settle
from aerolake.operators.joins import join_lookup

_MAX_ITERATIONS = 200


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``component_id``.

    The ``component_id`` is the minimum id in the component, and that node has no output row. In
    each iteration, a node links its smaller neighbours to its parent (its minimum neighbour) and
    points itself at its grandparent (pointer jumping). The edge count never increases, and long
    chains shrink by a constant factor per iteration.
    """
    node, target = F.col("node"), F.col("target")
    endpoints = F.greatest(*edge_list.columns).alias("node"), F.least(
        *edge_list.columns
    ).alias("target")
    edges = settle(edge_list.select(*endpoints).filter(node != target).distinct())
    for _ in range(_MAX_ITERATIONS):
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        joined = join_lookup(edges.select("node", "target"), parents, "node", "inner")
        joined = join_lookup(joined, parents.toDF("target", "beyond"), "target")
        is_parent = target == F.col("parent")
        updated_edges = joined.select(
            F.when(is_parent, node).otherwise(target).alias("node"),
            F.coalesce(F.when(is_parent, F.col("beyond")), "parent").alias("target"),
            (~is_parent | F.col("beyond").isNotNull()).alias("moved"),
        )
        edges = settle(
            updated_edges.groupBy("node", "target").agg(F.max("moved").alias("moved"))
        )
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.select(node.alias("doc_id"), target.alias("component_id"))
    raise RuntimeError(f"The components did not settle in {_MAX_ITERATIONS} steps.")

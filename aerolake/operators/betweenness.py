"""Exact betweenness centrality of a directed graph with positive edge lengths.

The work is partitioned by source node, following Brandes, "A faster algorithm for betweenness
centrality" (2001). For one source, the edges on shortest paths form a DAG. If ``paths(v)`` is the
number of paths in that DAG from the source to ``v``, then the source's dependency on ``v`` is
``paths(v)`` times the sum of ``1 / paths(t)`` over all paths from ``v`` to any descendant ``t``.
Both factors are computed by propagating values through the DAG, once forwards and once backwards.

If the graph's measured size fits the broadcast limit, it is broadcast and each task processes a
subset of the sources. Larger graphs run the same algorithm using distributed joins.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.execution import pickle_module_by_value
from aerolake.operators.graphs import get_nodes
from aerolake.operators.joins import materialize_and_check_size
from aerolake.operators.reshape import union_all
from aerolake.sources.scratch import materialize

pickle_module_by_value(__name__)

# The joins produce a row per (source, node), so sources are processed in batches of about this size.
_SOURCES_PER_BATCH = 1024


def betweenness(edges: DataFrame, tie_tolerance: float = 0.0) -> DataFrame:
    """Compute ``betweenness`` for each string ``node`` in the distinct edges ``(src, dst, length)``.

    Betweenness is the fraction of shortest paths through the node, averaged over all ordered pairs
    of other nodes. Paths are tied if their lengths agree within the relative ``tie_tolerance``.
    """
    edges, is_small = materialize_and_check_size(
        edges.select("src", "dst", F.col("length").cast("double"))
    )
    dependency_fn = _dependencies_by_broadcast if is_small else _dependencies_by_joins
    dependencies, node_count = dependency_fn(edges, tie_tolerance)
    pair_count = max((node_count - 1) * (node_count - 2), 1)
    return dependencies.groupBy("node").agg(
        (F.sum("dependency") / pair_count).alias("betweenness")
    )


def _dependencies_by_broadcast(
    edges: DataFrame, tie_tolerance: float
) -> tuple[DataFrame, int]:
    spark = edges.sparkSession
    edge_table = edges.toArrow().sort_by([("src", "ascending"), ("dst", "ascending")])
    endpoints = np.concatenate(
        [edge_table["src"].to_numpy(), edge_table["dst"].to_numpy()]
    )
    node_names, node_indices = np.unique(endpoints, return_inverse=True)
    node_count = len(node_names)
    graph = spark.sparkContext.broadcast(
        (node_names, *np.split(node_indices, 2), edge_table["length"].to_numpy())
    )

    def sum_over_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, src, dst, length = graph.value
        totals = np.zeros(len(nodes))
        for batch in batches:
            for source in batch["id"].to_pylist():
                is_source = np.arange(len(nodes)) == source
                edge_mask = _shortest_path_edge_mask(
                    is_source, src, dst, length, tie_tolerance
                )
                totals += _compute_dependencies(
                    is_source, src[edge_mask], dst[edge_mask]
                )
        yield pa.record_batch(
            {"node": pa.array(nodes, pa.string()), "dependency": totals}
        )

    sources = spark.range(node_count)
    return (
        sources.mapInArrow(sum_over_sources, "node string, dependency double"),
        node_count,
    )


def _shortest_path_edge_mask(
    is_source: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    length: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    distance = np.where(is_source, 0.0, np.inf)
    while True:
        candidate = distance[src] + length
        is_shorter = candidate < distance[dst]
        if not is_shorter.any():
            return (candidate <= distance[dst] * (1 + tolerance)) & (
                distance[src] < distance[dst]
            )
        np.minimum.at(distance, dst[is_shorter], candidate[is_shorter])


def _compute_dependencies(
    is_source: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    path_counts = _propagate_values(is_source.astype(float), src, dst)
    inverse_counts = np.divide(
        1.0, path_counts, out=np.zeros_like(path_counts), where=path_counts > 0
    )
    return path_counts * _propagate_values(inverse_counts, dst, src)


def _propagate_values(
    frontier: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Propagate each node's value along all outgoing paths and return the sum received per node."""
    received = np.zeros_like(frontier)
    while frontier.any():
        frontier = np.bincount(end, weights=frontier[start], minlength=len(frontier))
        received += frontier
    return received


def _dependencies_by_joins(
    edges: DataFrame, tie_tolerance: float
) -> tuple[DataFrame, int]:
    nodes = materialize(get_nodes(edges))
    node_count = nodes.count()
    batch_count = ceil(node_count / _SOURCES_PER_BATCH)
    totals = nodes.withColumn("dependency", F.lit(0.0))
    for batch_id in range(batch_count):
        in_batch = F.pmod(F.xxhash64("node"), F.lit(batch_count)) == batch_id
        sources = nodes.filter(in_batch).withColumn("source", F.col("node"))
        dag_edges = _shortest_path_edges(sources, edges, tie_tolerance)
        path_counts = _propagate_rows(
            sources.withColumn("value", F.lit(1.0)), dag_edges, "src", "dst"
        )
        backward_sums = _propagate_rows(
            path_counts.withColumn("value", 1 / F.col("value")), dag_edges, "dst", "src"
        )
        dependencies = (
            path_counts.withColumnRenamed("value", "paths")
            .join(backward_sums, ["source", "node"])
            .select("node", (F.col("paths") * F.col("value")).alias("dependency"))
        )
        totals = materialize(
            totals.unionByName(dependencies)
            .groupBy("node")
            .agg(F.sum("dependency").alias("dependency"))
        )
    return totals, node_count


def _shortest_path_edges(
    sources: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Return the edges ``(source, src, dst)`` that lie on a shortest path from each source."""

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return frontier.join(edges, F.col("node") == F.col("src")).select(
            "source",
            "src",
            F.col("dst").alias("node"),
            F.col("distance").alias("behind"),
            (F.col("distance") + F.col("length")).alias("via"),
        )

    distances_df = sources.withColumns(
        {"distance": F.lit(0.0), "improved": F.lit(True)}
    )
    while not distances_df.filter("improved").isEmpty():
        min_distance = F.least(F.min("distance"), F.min("via"))
        distances_df = materialize(
            distances_df.unionByName(
                expand_frontier(distances_df.filter("improved")),
                allowMissingColumns=True,
            )
            .groupBy("source", "node")
            .agg(
                min_distance.alias("distance"),
                (~min_distance.eqNullSafe(F.min("distance"))).alias("improved"),
            )
        )
    distance = F.col("distance")
    return materialize(
        expand_frontier(distances_df)
        .join(distances_df, ["source", "node"])
        .filter(
            (F.col("via") <= distance * (1 + tolerance)) & (F.col("behind") < distance)
        )
        .select("source", "src", F.col("node").alias("dst"))
    )


def _propagate_rows(
    frontier: DataFrame, edges: DataFrame, start: str, end: str
) -> DataFrame:
    """Propagate ``(source, node, value)`` rows along each source's edges, like ``_propagate_values``."""
    adjacency = edges.select(
        "source", F.col(start).alias("node"), F.col(end).alias("next")
    )
    received = [frontier.limit(0)]
    while not frontier.isEmpty():
        frontier = materialize(
            frontier.join(adjacency, ["source", "node"])
            .groupBy("source", F.col("next").alias("node"))
            .agg(F.sum("value").alias("value"))
        )
        received.append(frontier)
    return (
        union_all(received).groupBy("source", "node").agg(F.sum("value").alias("value"))
    )

"""Weighted PageRank. Each iteration joins ranks to edges and sums the contributions per node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.graphs import get_nodes
from aerolake.operators.joins import fits_broadcast, join_lookup
from aerolake.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 8
_SINGLE_TASK_MAX_BYTES = 16 * 1024 * 1024


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 600,
) -> DataFrame:
    """Compute ``pagerank`` for each ``node`` in the directed edges ``(src, dst, weight)``.

    The random walk follows an edge with probability ``damping``, in proportion to the positive
    weights. Otherwise, and from dangling nodes, it teleports to a random node. Ranks sum to 1.
    Iteration stops when a step's L1 change, relative to the total rank, is below ``tolerance``.
    Raises ``RuntimeError`` if the ranks do not converge within ``max_steps``.

    The teleport term is the same for every node, so it only sets the scale of the ranks. It can
    therefore stay fixed between checkpoints, and no iteration needs a pass over the dangling
    nodes.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1.")
    transitions = materialize(_build_transitions(edges, get_nodes(edges), damping))
    is_small = fits_broadcast(transitions, _SINGLE_TASK_MAX_BYTES)
    nodes = transitions.filter(F.col("share").isNull()).select(
        F.col("src").alias("node")
    )
    ranks = nodes.withColumn("rank", F.lit(1.0))
    teleport = 1 - damping
    # A graph that fits in one task needs no shuffle, so all steps between checkpoints run as one
    # job. A larger one is shuffled by source once per checkpoint, and ranks are shuffled to match.
    transitions = F.broadcast(transitions) if is_small else transitions
    for _ in range(0, max_steps, _STEPS_PER_CHECKPOINT):
        ranks = ranks.coalesce(1) if is_small else ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = _update_ranks(ranks, transitions, teleport)
        ranks = materialize(ranks)
        total_rank, l1_change, mean_change = ranks.agg(
            F.sum("rank"), F.sum(F.abs("change")), F.avg("change")
        ).first()
        if total_rank is None or l1_change < tolerance * total_rank:
            return ranks.select(
                "node", (F.col("rank") / (total_rank or 1)).alias("pagerank")
            )
        # Match the teleport term to the leaked rank mass: a constant total converges fastest.
        teleport -= mean_change
    raise RuntimeError(f"PageRank did not converge in {max_steps} steps.")


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability as ``share``, plus a self-loop per node.

    The added self-loops have a null ``share``. They apply the teleport term, including to nodes
    with no incoming edges, and carry the previous rank.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = join_lookup(edges, out_weights, "src").select(
        "src", "dst", (damping * F.col("weight") / F.col("outgoing")).alias("share")
    )
    self_loops = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _update_ranks(
    ranks: DataFrame, transitions: DataFrame, teleport: float
) -> DataFrame:
    new_rank = F.sum(F.coalesce(F.col("rank") * F.col("share"), F.lit(teleport)))
    previous_rank = F.sum(F.when(F.col("share").isNull(), F.col("rank")))
    return (
        join_lookup(transitions, ranks, F.col("src") == F.col("node"), "inner")
        .groupBy(F.col("dst").alias("node"))
        .agg(new_rank.alias("rank"), (new_rank - previous_rank).alias("change"))
    )

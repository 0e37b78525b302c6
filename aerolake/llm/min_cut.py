"""Optimal binary labelling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def minimum_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises total gain minus cut edge weight.

    A positive gain is a source-to-node capacity, and a negative gain is a node-to-sink capacity.
    Each node's excess is pushed along shortest augmenting paths to nodes with a deficit. If no path
    exists, all visited nodes are on the source side and are skipped in later searches.
    """
    excess = list(gains)
    source_side = [False] * len(gains)
    residual = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    for start in range(len(gains)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, target = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if target is None:
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], target
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start], -excess[target], *(residual[u][v] for u, v in path)
            )
            excess[start] -= flow
            excess[target] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS predecessor map and the nearest node with a deficit (None if unreachable)."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None

"""Compute a packing plan from a length histogram using non-negative least squares (NNLS).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The cost depends on the window size, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The piece counts by length within one sequence, and the number of sequences with that layout.
Pattern = tuple[Counter, int]

_MAX_BINS = 256


def plan_sequences(histogram: np.ndarray, max_depth: int = 3) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length ``n >= 1``.

    The window size is the histogram's last index. Lengths are grouped into at most 256 bins, and
    every strategy (a combination of up to ``max_depth`` bins that fills the window) is enumerated.
    Repeat counts are fitted to the histogram and rounded. A strategy is repeated only while it has
    pieces available, and the remaining pieces are packed greedily with no depth limit.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = []
    bin_width = -(-window // _MAX_BINS)
    num_bins = window // bin_width

    def add_pattern(length_counts: Counter, max_repeats: float = np.inf) -> int:
        repeats = int(
            min(
                max_repeats,
                *(
                    remaining[length] // count
                    for length, count in length_counts.items()
                ),
            )
        )
        for length, count in length_counts.items():
            remaining[length] -= count * repeats
        plan.append((length_counts, repeats))
        return repeats

    demand = np.bincount(-(-np.arange(window + 1) // bin_width), remaining)[
        : num_bins + 1
    ]
    strategies = np.array(
        [
            s + (0,) * (max_depth - len(s))
            for s in _enumerate_bin_combinations(num_bins, max_depth, num_bins)
        ]
    )
    target_repeats = np.rint(solve_repeats(strategies, demand)).astype(np.int64)
    for strategy, repeats in zip(
        strategies[target_repeats > 0], target_repeats[target_repeats > 0]
    ):
        while repeats and (
            length_counts := _longest_in_bins(
                strategy[strategy > 0], bin_width, remaining
            )
        ):
            repeats -= add_pattern(length_counts, repeats)
    while remaining.any():
        add_pattern(_build_greedy_pattern(remaining))
    return plan


def solve_repeats(strategies: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat count of each strategy that best fits the per-bin demand.

    Each row of ``strategies`` lists bin indices, padded with 0. Uses the Lawson-Hanson active-set
    method, which selects no more strategies than there are bins.
    """
    selected = np.empty(0, np.int64)
    weights = np.empty(0)
    usage_matrix = np.empty((0, len(demand)))
    for _ in range(10 * len(demand)):
        neg_gradient = (demand - weights @ usage_matrix)[strategies].sum(axis=1)
        best_idx = neg_gradient.argmax()
        if neg_gradient[best_idx] <= 1e-9 * max(demand.max(), 1):
            break
        bin_usage = np.bincount(
            strategies[best_idx][strategies[best_idx] > 0], minlength=len(demand)
        )
        selected = np.append(selected, best_idx)
        weights = np.append(weights, 0)
        usage_matrix = np.vstack([usage_matrix, bin_usage])
        while (
            (
                unconstrained := np.linalg.solve(
                    usage_matrix @ usage_matrix.T, usage_matrix @ demand
                )
            )
            < 0
        ).any():
            # Step towards the unconstrained solution until a weight hits 0, then drop that strategy.
            negative_idx = np.flatnonzero(unconstrained < 0)
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - unconstrained[negative_idx]
            )
            weights = np.maximum(
                weights + step_sizes.min() * (unconstrained - weights), 0
            )
            keep_mask = np.arange(len(selected)) != negative_idx[step_sizes.argmin()]
            selected = selected[keep_mask]
            weights = weights[keep_mask]
            usage_matrix = usage_matrix[keep_mask]
        weights = unconstrained
    repeats = np.zeros(len(strategies))
    repeats[selected] = weights
    return repeats


def _enumerate_bin_combinations(
    capacity: int, max_depth: int, max_bin: int
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing tuples of up to ``max_depth`` bins <= ``max_bin`` summing to ``capacity``."""
    if not capacity:
        yield ()
    elif max_depth:
        for first in range(min(capacity, max_bin), (capacity - 1) // max_depth, -1):
            yield from (
                (first, *rest)
                for rest in _enumerate_bin_combinations(
                    capacity - first, max_depth - 1, first
                )
            )


def _longest_in_bins(
    bins: np.ndarray, bin_width: int, remaining: np.ndarray
) -> Counter | None:
    """Select the longest remaining piece in each bin, or return None if any bin is exhausted."""
    length_counts = Counter()
    for max_length in (bins * bin_width).tolist():
        length = next(
            (
                n
                for n in range(max_length, max_length - bin_width, -1)
                if remaining[n] > length_counts[n]
            ),
            0,
        )
        if not length:
            return None
        length_counts[length] += 1
    return length_counts


def _build_greedy_pattern(remaining: np.ndarray) -> Counter:
    """Build a pattern by repeatedly taking the longest piece that fits.

    After the first piece, prefer a piece or a pair of pieces that fills the window exactly.
    """
    available = remaining.copy()
    capacity = len(remaining) - 1
    length_counts = Counter()
    while (candidates := np.flatnonzero(available[: capacity + 1])).size:
        gaps = capacity - candidates
        exact_fits = candidates[(gaps == 0) | (available[gaps] > (gaps == candidates))]
        length = int(
            exact_fits[-1] if length_counts and exact_fits.size else candidates[-1]
        )
        length_counts[length] += 1
        available[length] -= 1
        capacity -= length
    return length_counts

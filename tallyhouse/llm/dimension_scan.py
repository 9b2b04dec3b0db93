"""Adaptive dimension sampling for searching a shard of vectors in one task (Gao and Long, 2023).

After a random rotation, the fraction of the squared distance between two vectors that falls in the
leading dimensions follows a known Beta distribution. Candidates are therefore scanned one column
block at a time, and each is pruned as soon as its partial distance rejects the hypothesis that it
is as close as the query's current worst neighbour.
"""

import numpy as np

from tallyhouse.llm.arrays import run_offsets, expand_segments

# Allows for the rounding of unit vectors to single precision.
_TOLERANCE = 1e-5
_VALUES_PER_STEP = 1 << 21


def compute_pruning_thresholds(
    block_widths: list[int], significance: float
) -> np.ndarray:
    """Return an upper bound on the cumulative fraction of squared distance after each block.

    Each bound is exceeded with probability at most ``significance``.
    """
    grid = np.linspace(0, 1, 20_001)[1:-1]
    thresholds = np.ones(len(block_widths))
    for block, scanned_dims in enumerate(np.cumsum(block_widths[:-1])):
        remaining_dims = sum(block_widths) - scanned_dims
        log_density = (scanned_dims / 2 - 1) * np.log(grid) + (
            remaining_dims / 2 - 1
        ) * np.log1p(-grid)
        tail_mass = np.cumsum(np.exp(log_density - log_density.max())[::-1])[::-1]
        thresholds[block] = grid[tail_mass < significance * tail_mass[0]].min(initial=1)
    return thresholds


def prune_candidates(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    radii: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-candidate pairs that may lie within their squared radius.

    Both inputs are lists of column blocks. Only the first block is evaluated for all pairs.
    """
    radii = radii + _TOLERANCE
    left, right = queries[0], candidates[0]
    partial_dist = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    query_idx, candidate_idx = np.nonzero(
        partial_dist <= radii * thresholds[0] + _TOLERANCE
    )
    partial_dist = partial_dist[query_idx, candidate_idx]
    radii = radii[query_idx, candidate_idx]
    for left, right, threshold in zip(
        queries[1:], candidates[1:], thresholds[1:], strict=True
    ):
        diffs = left.take(query_idx, axis=0) - right.take(candidate_idx, axis=0)
        partial_dist += np.einsum("ij,ij->i", diffs, diffs)
        (unpruned,) = np.nonzero(partial_dist <= radii * threshold + _TOLERANCE)
        query_idx = query_idx[unpruned]
        candidate_idx = candidate_idx[unpruned]
        partial_dist = partial_dist[unpruned]
        radii = radii[unpruned]
    return query_idx, candidate_idx


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows, summing in dimension order."""
    products = np.empty(len(left_rows))
    chunk_size = max(1, _VALUES_PER_STEP // left.shape[1])
    for start in range(0, len(products), chunk_size):
        pairs = slice(start, start + chunk_size)
        terms = left[left_rows[pairs]] * right[right_rows[pairs]]
        products[pairs] = np.cumsum(terms, axis=1)[:, -1]
    return products


class TopKCandidates:
    """Tracks the running top ``k`` candidates per query, breaking ties by smaller id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k = k
        self.query = np.zeros(0, int)
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.bar = np.full(n_queries, -np.inf)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates and update ``bar``, each query's minimum qualifying score."""
        qualifies = scores >= self.bar[query_idx]
        query_idx = np.append(self.query, query_idx[qualifies])
        ids = np.append(self.ids, ids[qualifies])
        scores = np.append(self.scores, scores[qualifies])
        order = np.lexsort((ids, -scores, query_idx))
        _, rank = expand_segments(np.diff(run_offsets(query_idx[order])))
        top_k = order[rank < self.k]
        kth = order[rank == self.k - 1]
        self.query, self.ids, self.scores = query_idx[top_k], ids[top_k], scores[top_k]
        self.bar[query_idx[kth]] = scores[kth]

"""Track the running top-k candidates for many queries at once."""

from __future__ import annotations

import numpy as np

from quotehouse.llm.batches import run_start_mask


class TopKTracker:
    """Track the ``k`` highest-scoring ids per query, breaking ties by the smaller id.

    Duplicate ids keep their highest score. ``floors`` holds each query's minimum qualifying score:
    the initial threshold, or the k-th best score once the query has k results.
    """

    def __init__(self, thresholds: np.ndarray, k: int):
        self.floors, self._k = thresholds.copy(), k
        self._ids = np.zeros((len(thresholds), k), np.int64)
        self._scores = np.zeros((len(thresholds), k), thresholds.dtype)
        self._taken = np.zeros((len(thresholds), k), bool)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        thresholds = self.floors[query_idx]
        wins_tie = ~self._taken[query_idx, -1] | (ids < self._ids[query_idx, -1])
        qualifies = (scores > thresholds) | ((scores == thresholds) & wins_tie)
        if not qualifies.any():
            return
        existing = self.entries(np.unique(query_idx[qualifies]))
        query_idx, ids, scores = (
            np.append(new[qualifies], old)
            for new, old in zip((query_idx, ids, scores), existing)
        )
        id_order = np.lexsort((-scores, ids, query_idx))
        top_idx = id_order[run_start_mask(query_idx[id_order], ids[id_order])]
        top_idx = top_idx[np.lexsort((-scores[top_idx], query_idx[top_idx]))]
        rank = np.arange(len(top_idx)) - np.searchsorted(
            query_idx[top_idx], query_idx[top_idx]
        )
        top_idx = top_idx[rank < self._k]
        rank = rank[rank < self._k]
        slots = query_idx[top_idx], rank
        self._ids[slots], self._scores[slots], self._taken[slots] = (
            ids[top_idx],
            scores[top_idx],
            True,
        )
        kth_idx = top_idx[rank == self._k - 1]
        self.floors[query_idx[kth_idx]] = scores[kth_idx]

    def entries(
        self, query_idx: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each top-k entry for the given queries (default: all)."""
        query_idx = np.arange(len(self.floors)) if query_idx is None else query_idx
        row, rank = np.nonzero(self._taken[query_idx])
        return (
            query_idx[row],
            self._ids[query_idx[row], rank],
            self._scores[query_idx[row], rank],
        )

"""Cover tree (Beygelzimer, Kakade and Langford, 2006) for top-k inner product search within score windows.

Each vector is augmented with one extra component so that all vectors have the norm of the longest.
Queries are padded with a zero, so inner products are unchanged but depend only on the angle. A
node's vectors lie within a radius of its centre, forming a spherical cap. The angles to the cap's
nearest and farthest edges give upper and lower bounds on their inner products.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

from quotehouse.llm.leaders import TopKTracker

# The covering radius shrinks by this factor at each level. Distances concentrate in high dimensions,
# so with the textbook factor of 2 every vector would be a child of the root.
BASE = 1.15

# Bounds are widened by this fraction of the maximum inner product, far more than any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class RangeQueries:
    """A batch of queries with integer ``vectors``, each with several score windows from ``low`` to ``high``.

    A query matches rows with the same label if ``same_label`` is set, and rows with other labels
    otherwise. It never matches its own id.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


@dataclass
class _Node:
    rows: np.ndarray
    centre: int
    radius: float
    children: slice | None = None


class CoverTree:
    """Index of integer ``vectors`` with squared norms below 2**62. ``verified`` counts exact inner products."""

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        leaf_rows: int = 256,
    ):
        self._ids = ids
        self._labels = labels
        self._vectors = vectors
        self.verified = 0
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        self._length = math.sqrt(max(squared_norms.max(), 1))
        extra_component = np.sqrt(max(squared_norms.max(), 1) - squared_norms)
        self._units = np.column_stack([vectors, extra_component]) / self._length

        all_rows = np.arange(len(vectors))
        self.nodes = [_Node(all_rows, 0, _distances(self._units, self._units[0]).max())]
        for node in self.nodes:
            if len(node.rows) > leaf_rows and node.radius > _TOLERANCE:
                children = self._cover(node)
                node.children = slice(len(self.nodes), len(self.nodes) + len(children))
                self.nodes += children
        self._centres = self._units[[node.centre for node in self.nodes], :-1]
        self._half_angles = 2 * np.arcsin(
            np.minimum([node.radius / 2 for node in self.nodes], 1)
        )

    def _cover(self, node: _Node) -> list[_Node]:
        """Split ``node`` into children that cover it within the next level's radius.

        The child centres are more than that radius apart, and the first is the node's own centre.
        """
        radius = BASE ** (math.ceil(math.log(node.radius, BASE) - 1e-9) - 1)
        units = self._units[node.rows]
        centres = [node.centre]
        nearest = np.zeros(len(units), np.int64)
        distances = _distances(units, self._units[node.centre])
        while distances.max() > radius:
            centres.append(node.rows[distances.argmax()])
            new_distances = _distances(units, self._units[centres[-1]])
            nearest[new_distances < distances] = len(centres) - 1
            np.minimum(distances, new_distances, out=distances)
        masks = (nearest == child for child in range(len(centres)))
        return [
            _Node(node.rows[mask], centre, distances[mask].max())
            for centre, mask in zip(centres, masks)
        ]

    def search(self, batch: RangeQueries, k: int) -> TopKTracker:
        """Return the top ``k`` rows per window. Window w of query q has index ``q * windows_per_query + w``.

        All queries share one best-first traversal, which expands the node with the highest upper
        bound for any query. A node is pruned for a query if its bounds overlap none of the query's
        windows. A window's lower bound is raised to the k-th best score found in it.
        """
        top_k = TopKTracker(batch.low.ravel(), k)
        low = top_k.floors.reshape(batch.low.shape)
        vectors = batch.vectors.astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        directions = vectors / np.maximum(norms, 1)[:, None]
        max_scores = norms * self._length
        # Doubles represent every partial sum exactly as long as the product of the norms is below 2**53.
        operands = vectors if max_scores.max() < 2**52 else batch.vectors

        def overlaps_window(
            queries: np.ndarray, lower: np.ndarray, upper: np.ndarray
        ) -> np.ndarray:
            overlap = np.maximum(lower[..., None], low[queries]) <= np.minimum(
                upper[..., None], batch.high[queries]
            )
            return overlap.any(axis=-1)

        def push_nodes(nodes: slice, queries: np.ndarray) -> None:
            angles = np.arccos(
                np.clip(self._centres[nodes] @ directions[queries].T, -1, 1)
            )
            max_cos = (
                np.cos(np.maximum(angles - self._half_angles[nodes, None], 0))
                + _TOLERANCE
            )
            min_cos = (
                np.cos(np.minimum(angles + self._half_angles[nodes, None], np.pi))
                - _TOLERANCE
            )
            lower = min_cos * max_scores[queries]
            upper = max_cos * max_scores[queries]
            for i, active in enumerate(overlaps_window(queries, lower, upper)):
                if active.any():
                    entry = (
                        nodes.start + i,
                        queries[active],
                        lower[i, active],
                        upper[i, active],
                    )
                    heapq.heappush(heap, (-max_cos[i, active].max(), *entry))

        heap = []
        push_nodes(slice(0, 1), np.arange(len(vectors)))
        while heap:
            _, node_index, queries, lower, upper = heapq.heappop(heap)
            node, queries = (
                self.nodes[node_index],
                queries[overlaps_window(queries, lower, upper)],
            )
            if node.children:
                push_nodes(node.children, queries)
            elif len(queries):
                self._verify(node.rows, queries, operands, batch, top_k)
        return top_k

    def _verify(
        self,
        leaf: np.ndarray,
        queries: np.ndarray,
        operands: np.ndarray,
        batch: RangeQueries,
        top_k: TopKTracker,
    ) -> None:
        # Duplicate vectors share one leaf, which can be arbitrarily large, so score it in chunks.
        for rows in np.array_split(leaf, -(-len(leaf) // 512)):
            scores = (
                operands[queries] @ self._vectors[rows].astype(operands.dtype).T
            ).astype(np.int64)
            self.verified += scores.size
            eligible = (
                batch.labels[queries, None] == self._labels[rows]
            ) == batch.same_label
            eligible &= batch.ids[queries, None] != self._ids[rows]
            low = top_k.floors.reshape(batch.low.shape)[queries]
            high = batch.high[queries]
            min_score = np.where(low <= high, low, np.iinfo(np.int64).max).min(
                axis=1, keepdims=True
            )
            query, row = np.nonzero(
                eligible
                & (scores >= min_score)
                & (scores <= high.max(axis=1, keepdims=True))
            )
            score = scores[query, row]
            pair, window = np.nonzero(
                (low[query] <= score[:, None]) & (score[:, None] <= high[query])
            )
            top_k.offer(
                queries[query[pair]] * low.shape[1] + window,
                self._ids[rows[row[pair]]],
                score[pair],
            )


def _distances(units: np.ndarray, unit: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (units @ unit), 0))

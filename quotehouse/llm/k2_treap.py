"""K²-treap with K = 2 (Brisaboa et al., 2014) for finding the top-k columns by weighted sum.

The grid is split recursively into quadrants. Each non-empty cell is a node that stores its
highest-valued remaining point and passes the others to its children, so a node's value is an upper
bound for its subtree. Nodes are numbered in level order from 1 and compressed in three ways:

- the topology takes four bits per node, and the n-th set bit represents node n + 1;
- coordinates are relative to the cell, using only the bits needed for its side length;
- values are delta-encoded against the parent's and bit-packed per level.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from quotehouse.llm.batches import lengths_to_offsets, run_start_mask

# Column ranges are expanded in batches of this size to amortise NumPy call overhead.
_RANGES_AT_ONCE = 256
_ONE = np.uint64(1)


class PackedInts:
    """Bit-packed array of non-negative integers of up to 56 bits, using the bit width of the largest value."""

    def __init__(self, bits: int, data: np.ndarray):
        self.bits, self.data = bits, data
        self._eight_bytes = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

    @classmethod
    def of(cls, values: np.ndarray) -> PackedInts:
        bits = int(values.max(initial=0)).bit_length()
        groups = np.zeros((-(-len(values) // 8), 8), np.int64)
        groups.ravel()[: len(values)] = values
        # A group of eight values is byte-aligned, so each slot has the same bit offset in every row.
        rows = np.zeros((len(groups), bits + 8), np.uint8)
        for slot in range(8):
            start, shift = divmod(slot * bits, 8)
            rows[:, start : start + 8].view("<i8")[:, 0] |= groups[:, slot] << shift
        return cls(bits, np.append(rows[:, :bits], np.zeros(8, np.uint8)))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        start = indices * self.bits
        return (self._eight_bytes[start >> 3] >> (start & 7)) & ((1 << self.bits) - 1)


@dataclass(frozen=True)
class _Level:
    first_node: int
    rows: PackedInts
    columns: PackedInts
    drops: PackedInts


@dataclass(frozen=True)
class _Paths:
    """Search frontier at one level: a node and its value per query row (``asked``) and column range (``span``)."""

    asked: np.ndarray
    span: np.ndarray
    node: np.ndarray
    value: np.ndarray

    def where(self, wanted: np.ndarray) -> _Paths:
        indices = np.flatnonzero(wanted)
        return _Paths(
            self.asked[indices],
            self.span[indices],
            self.node[indices],
            self.value[indices],
        )


class K2Treap:
    """Index of distinct points with non-negative values, in a grid of ``width`` columns and under 2**31 rows."""

    def __init__(self, width: int, shape: np.ndarray, levels: list[_Level]):
        self.width = width
        self._shape = shape
        self._levels = levels
        self._set_before = lengths_to_offsets(np.bitwise_count(shape))

    @classmethod
    def build(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> K2Treap:
        """Build a treap from at least one point. Z-ordering keeps each cell's points contiguous at every level."""
        codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(codes)
        codes, remaining = codes[order], values[order]
        height = int(max(rows.max(), columns.max())).bit_length()
        levels = []
        set_bits = [np.empty(0, np.int64)]
        num_nodes = 0
        parent_cells = parent_values = None
        for side_bits in range(height, -1, -1):
            cells = codes >> 2 * side_bits
            starts = np.flatnonzero(run_start_mask(cells))
            maxima = np.maximum.reduceat(remaining, starts)
            argmax = np.flatnonzero(
                remaining == np.repeat(maxima, np.diff(starts, append=len(remaining)))
            )
            argmax = argmax[run_start_mask(cells[argmax])]
            deltas, cells = maxima, cells[starts]
            if levels:
                parent = np.searchsorted(parent_cells, cells >> 2)
                set_bits.append(4 * (levels[-1].first_node + parent) + (cells & 3))
                deltas = parent_values[parent] - maxima
            local_coords = (
                PackedInts.of(axis[order[argmax]] & ((1 << side_bits) - 1))
                for axis in (rows, columns)
            )
            levels.append(_Level(num_nodes + 1, *local_coords, PackedInts.of(deltas)))
            num_nodes = num_nodes + len(cells)
            parent_cells = cells
            parent_values = maxima
            codes, remaining, order = (
                np.delete(array, argmax) for array in (codes, remaining, order)
            )
        bits = np.zeros((num_nodes // 16 + 1) * 64, bool)
        bits[np.concatenate(set_bits)] = True
        return cls(
            int(columns.max()) + 1,
            np.packbits(bits, bitorder="little").view("<u8"),
            levels,
        )

    def to_buffers(self) -> list[bytes]:
        packed = [
            part
            for level in self._levels
            for part in (level.rows, level.columns, level.drops)
        ]
        header = [
            self.width,
            *(level.first_node for level in self._levels),
            *(part.bits for part in packed),
        ]
        return [
            np.array(header, "<i8").tobytes(),
            self._shape.tobytes(),
            *(part.data.tobytes() for part in packed),
        ]

    @classmethod
    def from_buffers(cls, buffers: list[bytes]) -> K2Treap:
        width, *header = np.frombuffer(buffers[0], "<i8").tolist()
        depth = len(header) // 4
        packed = [
            PackedInts(bits, np.frombuffer(data, np.uint8))
            for bits, data in zip(header[depth:], buffers[2:])
        ]
        levels = [
            _Level(first, *packed[3 * level : 3 * level + 3])
            for level, first in enumerate(header[:depth])
        ]
        return cls(width, np.frombuffer(buffers[1], "<u8"), levels)

    def top_columns(
        self, rows: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` columns and their scores, the sums of weight times value over distinct ``rows``.

        Scores below ``min_score`` are excluded, and ties are broken by the lower column index. All rows
        share one best-first traversal of the column ranges. A range's upper bound is the weighted sum
        of its frontier nodes' values plus the best partial score among its columns. The ranges with the
        highest bounds are expanded first, until no bound reaches the k-th best score.
        """
        height = len(self._levels) - 1
        scores = np.zeros(1 << (self.width - 1).bit_length(), np.int64)
        row_indices = np.arange(len(rows))
        zeros = np.zeros(len(rows), np.int64)
        roots = _Paths(row_indices, zeros, zeros + 1, self._levels[0].drops[zeros])
        tiebreaker = count()
        heap = [
            (-np.inf, next(tiebreaker), 0, self._visit(roots, 0, rows, weights, scores))
        ]
        while heap and -heap[0][0] >= min_score:
            _, _, level, paths = heapq.heappop(heap)
            if level == height:
                continue
            level += 1
            paths = self._visit(
                self._children(paths, rows >> (height - level) & 1),
                level,
                rows,
                weights,
                scores,
            )
            # Partial scores never decrease, so the k-th largest is already a safe pruning threshold.
            top_scores = scores[scores >= min_score]
            min_score = (
                min_score if len(top_scores) < k else np.partition(top_scores, -k)[-k]
            )

            bounds = np.maximum.reduceat(
                scores, np.arange(0, len(scores), 1 << height - level)
            )
            max_gain = np.zeros_like(bounds)
            np.add.at(max_gain, paths.span, weights[paths.asked] * paths.value)
            bounds += max_gain
            ranges = np.flatnonzero((max_gain > 0) & (bounds >= min_score))
            ranges = ranges[np.argsort(-bounds[ranges], kind="stable")]
            for start in range(0, len(ranges), _RANGES_AT_ONCE):
                in_batch = np.zeros(len(bounds), bool)
                in_batch[ranges[start : start + _RANGES_AT_ONCE]] = True
                heapq.heappush(
                    heap,
                    (
                        -bounds[ranges[start]],
                        next(tiebreaker),
                        level,
                        paths.where(in_batch[paths.span]),
                    ),
                )
        columns = np.flatnonzero(scores >= min_score)
        columns = columns[np.argsort(-scores[columns], kind="stable")[:k]]
        return columns, scores[columns]

    def _children(self, paths: _Paths, in_lower_half: np.ndarray) -> _Paths:
        """Return each path's non-empty left and right children. ``in_lower_half`` selects each row's half."""
        left_bit = 4 * paths.node + 2 * in_lower_half[paths.asked]
        child_bits = self._shape[left_bit >> 6] >> (left_bit & 63).view(np.uint64)
        has_left = np.flatnonzero(child_bits & _ONE)
        has_right = np.flatnonzero(child_bits & np.uint64(2))
        parent = np.append(has_left, has_right)
        bit = left_bit[parent]
        bit[len(has_left) :] += 1
        prefix_bits = self._shape[bit >> 6] << (63 - (bit & 63)).view(np.uint64)
        node = self._set_before[bit >> 6] + np.bitwise_count(prefix_bits) + 1
        return _Paths(
            paths.asked[parent],
            2 * paths.span[parent] + (bit & 1),
            node,
            paths.value[parent],
        )

    def _visit(
        self,
        paths: _Paths,
        level: int,
        rows: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
    ) -> _Paths:
        """Add each node's point to ``scores`` if it is in the path's query row, and return the non-leaf paths."""
        level_data = self._levels[level]
        side_bits = len(self._levels) - 1 - level
        index = paths.node - level_data.first_node
        value = paths.value - level_data.drops[index] if level else paths.value
        hit = np.flatnonzero(
            level_data.rows[index] == (rows & ((1 << side_bits) - 1))[paths.asked]
        )
        column = (paths.span[hit] << side_bits) + level_data.columns[index[hit]]
        np.add.at(scores, column, weights[paths.asked[hit]] * value[hit])
        child_bits = (
            self._shape.view(np.uint8)[paths.node >> 1]
            >> (paths.node.astype(np.uint8) << 2 & 4)
            & 15
        )
        return _Paths(paths.asked, paths.span, paths.node, value).where(child_bits)


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit i of each value to bit 2 * i, for Morton (Z-order) encoding."""
    spread = values.astype(np.int64)
    for shift in (16, 8, 4, 2, 1):
        spread |= spread << shift
        spread &= (1 << 64) // ((1 << shift) + 1)
    return spread

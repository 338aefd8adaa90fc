"""FM-index (Ferragina and Manzini, 2000), built by each task over its shard of passages."""

from __future__ import annotations

import numpy as np

from quotehouse.llm.batches import lengths_to_offsets, run_start_mask

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A symbol sequence stored in wavelet matrix layout, with one packed bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.packbits(
                np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append((words, ones_before, len(ones) - int(ones_before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the symbol's occurrences before the position.

        Levels start at the least significant bit, so the leaves are in symbol order and a top-down
        traversal ends at that sum.
        """
        for bit, (words, ones_before, zeros) in enumerate(self._levels):
            word = positions >> 6
            ones = ones_before.take(word) + np.bitwise_count(
                words.take(word) & _LOW_BITS.take(positions & 63)
            )
            positions = np.where(symbols >> bit & 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Index of passages of positive integer symbols, each tagged with the number of its document (its owner).

    The text and suffix array are discarded. Only the Burrows-Wheeler transform is stored, as a wavelet
    tree, plus each suffix's owner and longest common prefix (LCP) length in the smallest dtype that fits.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols.astype(np.int32), np.cumsum(lengths), 0)
        suffixes, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._top_symbol = text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._common = _RangeMinimumTree(lcp)
        self._owners = _RangeMinimumTree(np.repeat(owners, lengths + 1)[suffixes])

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, owner_limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each query position, among passages with owner < ``owner_limit``.

        Backward search is vectorised over all queries, from last symbol to first. If a step leaves
        no eligible passage, the match is shortened to that of the parent LCP interval and the step
        is retried (Ohlebusch, Gog and Kügel, 2010).
        """
        offsets = lengths_to_offsets(lengths)
        match_lengths = np.zeros(len(symbols), np.int64)
        start, pos, owner_limit = (
            array[lengths > 0] for array in (offsets[:-1], offsets[1:] - 1, owner_limit)
        )
        low, high, matched = (
            np.zeros_like(pos),
            np.full_like(pos, self._size),
            np.zeros_like(pos),
        )
        while len(pos):
            symbol = symbols[pos]
            next_low, next_high = self._transform.sorted_position(
                symbol, np.stack([low, high])
            )
            found = (next_low < next_high) & (symbol <= self._top_symbol)
            found[found] = self._owners.any_below(
                next_low[found], next_high[found], owner_limit[found]
            )

            advance = found | (matched == 0)
            low, high, matched = (
                np.where(found, next_low, low),
                np.where(found, next_high, high),
                matched + found,
            )
            retry = np.flatnonzero(~advance)
            low[retry], high[retry], matched[retry] = self._enclosing(
                low[retry], high[retry]
            )
            match_lengths[pos[found]] = matched[found]
            pos = pos - advance
            if not (active := pos >= start).all():
                start, pos, owner_limit, low, high, matched = (
                    array[active]
                    for array in (start, pos, owner_limit, low, high, matched)
                )
        return match_lengths

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bounds and LCP length of each suffix interval's parent."""
        lcp = np.maximum(self._common.values[low], self._common.values[high])
        parent_low = np.zeros_like(low)
        parent_high = np.full_like(high, self._size)
        non_root = lcp > 0
        parent_low[non_root] = self._common.nearest_below(
            low[non_root], lcp[non_root], -1
        )
        parent_high[non_root] = self._common.nearest_below(
            high[non_root], lcp[non_root], 1
        )
        return parent_low, parent_high, lcp


class _RangeMinimumTree:
    """Segment tree over non-negative ``values``. Storing the minima of blocks of 2, 4, 8, ... doubles the memory."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.min_scalar_type(values.max()))
        self._levels = [self.values]
        while len(self._levels[-1]) > 1:
            self._levels.append(
                np.minimum.reduceat(
                    self._levels[-1], np.arange(0, len(self._levels[-1]), 2)
                )
            )

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return whether each non-empty range ``[low, high)`` contains a value below its limit."""
        found = np.zeros(len(low), bool)
        pending = np.arange(len(low))
        for minima in self._levels:
            found[pending] = np.minimum(minima[low], minima[high - 1]) < limit[pending]
            low, high = low + 1 >> 1, high >> 1
            active = np.flatnonzero(~found[pending] & (low < high))
            if not len(active):
                break
            pending = pending[active]
            low = low[active]
            high = high[active]
        return found

    def nearest_below(
        self, start: np.ndarray, limit: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the first index from each start, in direction ``step``, with a value below its limit.

        Such an index must exist.
        """
        block = start.copy()
        ascending = np.arange(len(start))
        stack = []
        for minima in self._levels:
            ascending = ascending[minima[block[ascending]] >= limit[ascending]]
            if not len(ascending):
                break
            block[ascending] = block[ascending] + step >> 1
            stack.append((minima, ascending))
        for minima, descending in reversed(stack):
            near_child = 2 * block[descending] + (step < 0)
            block[descending] = near_child + step * (
                minima[near_child] >= limit[descending]
            )
        return block


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array of each suffix with its predecessor.

    Each zero is a unique passage terminator, so the number of rounds depends only on the longest
    passage. The LCP array is padded with 0 at both ends.
    """
    is_end = text == 0
    rank = np.where(is_end, np.cumsum(is_end) - 1, text.astype(np.int64) + is_end.sum())
    ranks = []
    while True:
        prefix_length = 1 << len(ranks)
        ranks.append(rank.astype(np.int32))
        keys = rank << 32
        keys[:-prefix_length] |= rank[prefix_length:]
        suffixes = np.argsort(keys)
        is_new_key = run_start_mask(keys[suffixes])
        if is_new_key.all():
            break
        rank[suffixes] = np.cumsum(is_new_key)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank.take(suffixes[:-1] + lcp) == rank.take(suffixes[1:] + lcp)).astype(
            np.int64
        ) << level
    return suffixes, np.concatenate([[0], lcp, [0]])

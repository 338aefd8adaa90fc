"""Vectorized word splitting and shingling for batches of texts.

A word is a run of bytes delimited by ASCII whitespace (space, and tab through carriage return).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from quotehouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    expand_ranges,
    run_start_mask,
)

# Byte translation tables, applied before splitting.
LOWER_CASE = bytes(range(256)).lower()
LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWER_CASE
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words:
    """The words in a batch of texts, as byte ranges of ``data``. Text i spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, byte_map: bytes | None = None):
        data, offsets = flatten_bytes(texts)
        view = memoryview(data)
        # End each text with a space, and pad with eight more so the last word can be read as a 64-bit integer.
        joined = b" ".join(
            [*(view[start:end] for start, end in pairwise(offsets.tolist())), b" " * 8]
        )
        self.data = np.frombuffer(
            joined.translate(byte_map) if byte_map else joined, np.uint8
        )
        self.text_starts = offsets + np.arange(len(offsets))
        self._inside = (self.data != 32) & (self.data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = (
                uint64_view[self.starts[pending_indices] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[pending_indices] - offset, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunk)
            pending_indices = pending_indices[lengths[pending_indices] > offset + 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        return to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def passages(self, start_indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Return the bytes of each span of ``word_counts[i]`` words beginning at word ``start_indices[i]``."""
        ranges = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + word_counts - 1].tolist(),
        )
        data = self.data.tobytes()
        return pa.array([data[start:end] for start, end in ranges], pa.binary())


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values in place with the SplitMix64 finalizer."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    ngrams = hashes.copy()
    for offset in range(1, size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += padded[offset : offset + len(hashes)]
    return mix64(ngrams)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of ``size``-word shingles, and the per-text offsets.

    A text with fewer than ``size`` words yields one shingle of all its words; a text with no words yields none.
    """
    # Pad with zeros between texts so that a short text's shingle doesn't include words from the next text.
    starts = words.bounds[:-1] + np.arange(len(words.counts)) * size
    padded_hashes = np.zeros(words.bounds[-1] + len(starts) * size, np.uint64)
    padded_hashes[expand_ranges(starts, words.counts)] = words.hashes()
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - size + 1, 1), 0
    )
    shingles = ngram_hashes(padded_hashes, size)[expand_ranges(starts, shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_distinct)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

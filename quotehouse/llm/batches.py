"""Helpers for the Arrow batches that a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Non-empty slices with about ``size`` bytes in ``column``; a longer value is never cut."""
    for batch in batches:
        lengths = _estimate_row_bytes(batch[column])
        for first, last in iter_run_bounds((np.cumsum(lengths) - lengths) // size):
            yield batch.slice(first, last - first)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`bounded`, but small batches are also joined until they have that size."""
    held, held_bytes = [], 0
    for part in split_batches(batches, column, max(size // 8, 1)):
        held.append(part)
        held_bytes += _estimate_row_bytes(part[column]).sum()
        if held_bytes >= size:
            yield pa.concat_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def split_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices in which ``column`` has one value, with that value. Use it on sorted rows."""
    for batch in batches:
        keys = batch[column].to_numpy()
        for first, last in iter_run_bounds(keys):
            yield int(keys[first]), batch.slice(first, last - first)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The bounds of each stretch of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of consecutive stretches with these lengths, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one stretch after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and their offsets. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary per stretch of ``values``, holding its bytes, without a copy."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One list per stretch of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """At least one list, all of one length, as rows."""
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    """Each value's length, and some more so that empty values fill a batch too."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 64

"""Tokenize text with a ``tokenizers`` file, caching so that most distinct words are encoded once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from quotehouse.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

BATCH_BYTES = 1 << 20

_MAX_CACHE_ENTRIES = 800_000
_MAX_CACHED_PIECE_LENGTH = 64
_CACHE_SLOTS = 1 << 22
# No piece can contain this separator, because there is a word boundary between a letter and a comma.
_PIECE_SEPARATOR = "\0a,\0"
_PIECES_PER_CALL = 48
_PROBE_TEXT = "It's  a Probe, with 12.5 café words...\n\nand\ttabs .\n <|endoftext|> U.S.A., ¡sí!  End."


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Encodes texts inside Spark tasks. The tokenizer file is read on the driver and broadcast to executors.

    No special tokens are added, and special-token strings in the input are encoded as plain text.
    Null is treated as an empty string. Texts are split at word boundaries and repeated pieces are
    served from a cache, which gives identical IDs for tokenizers that split at the same boundaries.
    Any other tokenizer receives unsplit texts.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(tokenizer_json)
        self.id_type = np.dtype(
            "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._splits_words = _splits_words(tokenizer)
        # Each worker unpickles a broadcast only once, so state added to this dict is reused by its later tasks.
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self._splits_words
            else np.unique(text_offsets)
        )
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._ids_of(pieces.dictionary).cast(pa.large_binary())
        id_bytes, piece_offsets = flatten_bytes(encoded.take(pieces.indices))
        token_ids = id_bytes.view(self.id_type)
        offsets = (
            piece_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.id_type.itemsize
        )
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            # Workers are reused across jobs, and their allocators retain memory freed by earlier jobs.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()
            worker_state["tokenizer"], worker_state["remembered"] = (
                _load_tokenizer(worker_state["definition"]),
                PieceCache(),
            )
            if self._splits_words:
                worker_state["tokenizer"].add_tokens(
                    [AddedToken(_PIECE_SEPARATOR, normalized=False)]
                )
        return worker_state["remembered"].look_up(pieces, self._encode_pieces)

    def _encode_pieces(self, pieces: list[bytes]) -> pa.Array:
        token_ids, offsets = (
            _encode_concatenated if self._splits_words else _encode_separately
        )(self._shared.value["tokenizer"], pieces)
        return to_binary_array(token_ids.astype(self.id_type), offsets)


class PieceCache:
    """Caches the encodings of the first ``capacity`` short pieces, in flat arrays to avoid per-entry objects.

    Pieces are looked up by hash and verified by comparing bytes. A piece that collides with an
    occupied slot is not cached and is re-encoded each time.
    """

    def __init__(self, capacity: int = _MAX_CACHE_ENTRIES, slots: int = _CACHE_SLOTS):
        # Empty slots point to entry 0, a null sentinel that matches no piece.
        self._room = capacity
        self._slots = np.zeros(slots, np.int32)
        self._pieces = self._encoded = pa.nulls(1, pa.binary())

    def look_up(
        self, pieces: pa.Array, encode: Callable[[list[bytes]], pa.Array]
    ) -> pa.Array:
        """Return the encoding of each piece, calling ``encode`` on the cache misses."""
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, piece_bytes), np.int64, len(piece_bytes)) % len(
            self._slots
        )
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), pieces).fill_null(True)
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        encoded = encode(piece_bytes[miss_indices].tolist())

        is_short = (
            pc.binary_length(pieces).to_numpy()[miss_indices]
            <= _MAX_CACHED_PIECE_LENGTH
        )
        to_cache = np.flatnonzero(is_short & (entries[miss_indices] == 0))[: self._room]
        if len(to_cache):
            self._room -= len(to_cache)
            self._slots[slots[miss_indices[to_cache]]] = len(self._pieces) + np.arange(
                len(to_cache)
            )
            self._pieces = pa.concat_arrays(
                [self._pieces, pieces.take(miss_indices[to_cache])],
                pa.system_memory_pool(),
            )
            self._encoded = pa.concat_arrays(
                [self._encoded, encoded.take(to_cache)], pa.system_memory_pool()
            )
        return pc.replace_with_mask(self._encoded.take(entries), is_miss, encoded)


def _encode_separately(
    tokenizer: Tokenizer, texts: Iterable[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text in its own tokenizer call and return the concatenated token IDs and their offsets."""
    decoded = (text.decode(errors="replace") for text in texts)
    token_ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in decoded
    ]
    return np.fromiter(chain.from_iterable(token_ids), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, token_ids), np.int64)
    )


def _encode_concatenated(
    tokenizer: Tokenizer, pieces: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_encode_separately`, but encode many short pieces per tokenizer call.

    Pieces are joined with a separator token, and the tokenizer encodes the text between separators independently.
    """
    chunks = (
        pieces[start : start + _PIECES_PER_CALL]
        for start in range(0, len(pieces), _PIECES_PER_CALL)
    )
    token_ids, _ = _encode_separately(
        tokenizer, (_PIECE_SEPARATOR.encode().join([*chunk, b""]) for chunk in chunks)
    )
    separator_indices = np.flatnonzero(
        token_ids == tokenizer.token_to_id(_PIECE_SEPARATOR)
    )
    return np.delete(token_ids, separator_indices), np.append(
        0, separator_indices - np.arange(len(separator_indices))
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split ``data`` into pieces.

    Boundaries fall between texts, before a space or newline that follows a visible character, and
    before a comma or period that follows an ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    after_visible = previous - np.uint8(0x21) < 0x5E
    # These are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    after_visible[1:] |= data[:-2] - np.uint8(0xC3) < 0x1D
    after_letter = (previous | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        after_visible & ((current == ord(" ")) | (current == ord("\n")))
    ) | (after_letter & ((current == ord(",")) | (current == ord("."))))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_words(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits the probe text at every boundary from :func:`_find_word_boundaries`."""
    if tokenizer.pre_tokenizer is None:
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    data, offsets = flatten_bytes(pa.array([_PROBE_TEXT]))
    pieces = to_binary_array(data, _find_word_boundaries(data, offsets)).to_pylist()
    return [
        word for piece in pieces for word in pre_tokenize(piece.decode())
    ] == pre_tokenize(_PROBE_TEXT)

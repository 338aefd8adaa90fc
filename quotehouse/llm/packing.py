"""Pack documents into training windows that each mix the sources in target proportions.

Each source is a queue of tokens, scheduled by deficit round-robin. In each round, a queue's deficit
grows by its quantum (its share of one window) and the queue emits that many whole tokens; the
fractional remainder carries over to the next round. The rounds are concatenated and split into
windows. When a queue is exhausted, its quantum is redistributed to the others, so all tokens are
packed and only the last window is padded.

Because documents can be split at any token, the number of tokens a queue has emitted after any round
can be computed from its own quantum. Each task therefore computes the turns (per-round token ranges)
of its own documents, and a distributed prefix sum over all turns gives their output positions. The
result matches a single sequential pass, regardless of the number of sources or the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.batches import (
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    flatten_bytes,
    iter_run_bounds,
    expand_ranges,
    run_start_mask,
)
from quotehouse.llm.frames import select_texts_with_id, with_exclusive_prefix_sum
from quotehouse.llm.tokenizing import BATCH_BYTES, Encoder
from quotehouse.operators.joins import skew_join
from quotehouse.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-6
_TOKENS_PER_BATCH = 1 << 20
_TURN_SCHEMA = "row long, round long, queue string, token long, length long"
_CHUNK_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


class DeficitRoundRobinSchedule:
    """Deficit round-robin over queues of known sizes, evaluated at any round without simulating earlier ones.

    Queues whose weights are proportional to their sizes are exhausted together and can be passed as one.
    The methods are vectorised: ``size`` and ``weight`` describe the queue that each input row belongs to.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        sizes = np.array(sizes, np.int64)
        weights = np.array(weights, float)
        # By virtual time t, a queue has been granted t * weight tokens, so it is exhausted at size / weight.
        finish_times, group_idx = np.unique(sizes / weights, return_inverse=True)
        active_weights = np.cumsum(np.bincount(group_idx, weights)[::-1])[::-1]
        self._times = np.append(0, finish_times)
        self._rounds = (
            np.append(0, np.cumsum(np.diff(self._times) * active_weights)) / window
        )
        self._last_round = -(-sizes.sum() // window)

    def sent(
        self, size: np.ndarray, weight: np.ndarray, rounds: np.ndarray
    ) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``rounds`` rounds: its quanta minus its deficit."""
        granted = np.minimum(
            np.interp(rounds, self._rounds, self._times) * weight + _ROUNDING_TOLERANCE,
            size,
        )
        return np.where(rounds >= self._last_round, size, granted.astype(np.int64))

    def round_of(
        self, size: np.ndarray, weight: np.ndarray, token_idx: np.ndarray
    ) -> np.ndarray:
        """Return the round in which a queue emits the token at ``token_idx``."""
        rounds = np.interp(
            (token_idx + 1 - _ROUNDING_TOLERANCE) / weight, self._times, self._rounds
        ).astype(np.int64)
        while True:
            too_early = self.sent(size, weight, rounds + 1) <= token_idx
            too_late = self.sent(size, weight, rounds) > token_idx
            if not (too_early | too_late).any():
                return rounds
            rounds = rounds + too_early - too_late

    def turns(
        self, size: np.ndarray, weight: np.ndarray, start: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token ranges by round. Return each turn's range index, round, start offset in its queue, and length."""
        first_round = self.round_of(size, weight, start)
        num_rounds = self.round_of(size, weight, start + count - 1) - first_round + 1
        num_steps = np.minimum(num_rounds, count)
        range_idx = np.repeat(np.arange(len(start)), num_steps)
        step = expand_ranges(0 * num_steps, num_steps)
        size, weight, start, end = (
            column[range_idx] for column in (size, weight, start, start + count)
        )
        # A quantum below one token leaves most rounds empty, so step through such ranges by token instead.
        rounds = first_round[range_idx] + step
        is_sparse = (num_rounds > count)[range_idx]
        rounds[is_sparse] = self.round_of(
            size[is_sparse], weight[is_sparse], (start + step)[is_sparse]
        )
        turn_start = np.maximum(self.sent(size, weight, rounds), start)
        turn_end = np.minimum(self.sent(size, weight, rounds + 1), end)
        is_valid = (turn_end > turn_start) & run_start_mask(range_idx, rounds)
        return (
            range_idx[is_valid],
            rounds[is_valid],
            turn_start[is_valid],
            (turn_end - turn_start)[is_valid],
        )


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its offsets in the document and the window.

    Columns: ``doc_id, source, doc_tokens, start, length, sequence_id, offset`` and ``ids``, encoded as
    little-endian unsigned 32-bit integers. Each queue emits its documents in ascending ``doc_id`` order.

    A source's target share of a window defaults to its share of all tokens; ``weights`` overrides it.
    Every source, including null, has its own queue, and queues are served in name order. A source whose
    share is below one token per window accumulates its deficit and emits single tokens.

    A null or empty text is encoded as just ``end_id``, and a long text spans multiple windows. Rows
    with a null ``doc_id`` are dropped. Duplicate rows are each packed.
    """
    weights = dict(weights or {})
    if any(not weight > 0 for weight in weights.values()):
        raise ValueError(
            "Weights must be positive; filter out a source to leave it unpacked"
        )
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    encoded = select_texts_with_id(docs, F.col("source").cast("string")).mapInArrow(
        partial(_tokenize_batches, encoder=encoder, end_id=end_id),
        "doc_id long, source string, doc_tokens long, ids binary",
    )
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()))

    # Null join keys never match, so map null to "". The "+" prefix keeps it distinct from an empty source name.
    queue_key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("queue")
    queue_weights = {f"+{source}": weight for source, weight in weights.items()}
    turns = _schedule_documents(
        encoded.select("row", "doc_id", "doc_tokens", queue_key), queue_weights, window
    )
    positioned_turns = with_exclusive_prefix_sum(
        turns, [], ["round", "queue", "token"], F.col("length"), "place"
    )
    turns_by_doc = positioned_turns.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", "length"))).alias("turns")
    )
    split_chunks = partial(_split_into_chunks, window=window, id_type=encoder.id_type)
    return encoded.join(turns_by_doc.hint("merge"), "row").mapInArrow(
        split_chunks, _CHUNK_SCHEMA
    )


def assemble_windows(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate each window's chunks in order and pad to ``window`` token ids.

    Returns ``sequence_id, n_tokens, doc_ids, doc_offsets, ids``.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        ),
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("doc_offsets"),
        F.rpad(concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


def _schedule_documents(
    docs: DataFrame, weights: Mapping[str, float], window: int
) -> DataFrame:
    """Compute each document's turns.

    Only the sizes of explicitly weighted queues, plus one total for the rest, are collected to the driver.
    """
    queue_sizes = materialize(
        docs.groupBy("queue").agg(F.sum("doc_tokens").alias("size"))
    )
    group_sizes = dict(
        queue_sizes.groupBy(F.when(F.col("queue").isin(list(weights)), F.col("queue")))
        .sum("size")
        .collect()
    )
    total = sum(group_sizes.values())
    groups = sorted(group_sizes, key=str)
    group_weights = [weights.get(name, group_sizes[name] / total) for name in groups]
    schedule = DeficitRoundRobinSchedule(
        [group_sizes[name] for name in groups], group_weights, window
    )
    docs_with_sizes = skew_join(docs, queue_sizes, ["queue"])
    docs_with_offsets = with_exclusive_prefix_sum(
        docs_with_sizes, ["queue"], ["doc_id", "row"], F.col("doc_tokens"), "first"
    )
    return docs_with_offsets.mapInArrow(
        partial(_assign_turns, schedule=schedule, weights=weights, total=total),
        _TURN_SCHEMA,
    )


def _assign_turns(
    batches: Iterator[pa.RecordBatch],
    schedule: DeficitRoundRobinSchedule,
    weights: Mapping[str, float],
    total: int,
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for start, end in iter_run_bounds(
            np.cumsum(input_batch["doc_tokens"].to_numpy()) // _TOKENS_PER_BATCH
        ):
            batch = input_batch.slice(start, end - start)
            size, doc_start, doc_tokens = (
                batch[name].to_numpy() for name in ("size", "first", "doc_tokens")
            )
            weight = np.array(
                list(map(weights.get, batch["queue"].to_pylist(), size / total)), float
            )
            doc_idx, rounds, turn_start, length = schedule.turns(
                size, weight, doc_start, doc_tokens
            )
            row_id = batch["row"].take(doc_idx)
            queue = batch["queue"].take(doc_idx)
            yield pa.record_batch(
                {
                    "row": row_id,
                    "round": rounds,
                    "queue": queue,
                    "token": turn_start,
                    "length": length,
                }
            )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], window: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids", 1 << 20):
        position, length = (
            field.to_numpy() for field in batch["turns"].flatten().flatten()
        )
        doc_idx = np.repeat(
            np.arange(len(batch)), batch["turns"].value_lengths().to_numpy()
        )
        start_in_doc = (
            lengths_to_offsets(length)[:-1]
            - lengths_to_offsets(batch["doc_tokens"].to_numpy())[doc_idx]
        )
        # A turn that crosses a window boundary continues in the next window.
        num_windows = (position + length - 1) // window - position // window + 1
        turn_idx, sequence_id = np.repeat(
            np.arange(len(doc_idx)), num_windows
        ), expand_ranges(position // window, num_windows)
        chunk_start = np.maximum(position[turn_idx], sequence_id * window)
        chunk_end = np.minimum(
            (position + length)[turn_idx], (sequence_id + 1) * window
        )
        ids = flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                name: batch[name].take(doc_idx[turn_idx])
                for name in ("doc_id", "source", "doc_tokens")
            }
            | {
                "start": start_in_doc[turn_idx] + chunk_start - position[turn_idx],
                "length": chunk_end - chunk_start,
                "sequence_id": sequence_id,
                "offset": chunk_start - sequence_id * window,
                "ids": to_binary_array(
                    ids, lengths_to_offsets(chunk_end - chunk_start)
                ),
            }
        )

"""Exact substring deduplication: remove passages that occur in an earlier document, using an FM-index per shard.

Querying every shard with every document would take quadratic time, so shards are partitioned by
content. The *anchor* of a window of words is its n-gram with the smallest hash (a minimiser,
Roberts et al., 2004). Identical windows have the same anchor, and consecutive windows usually do:

1. Each document emits its spans of consecutive windows with the same anchor (the ``stretch``
   column). A span whose anchor occurs in no other document cannot contain a duplicate.
2. The text of the remaining spans is shuffled by anchor. To avoid skew, spans with a frequent
   anchor are split into individual windows, which are partitioned by a hash of their full content.
3. Each shard is indexed and queried with its own passages. An interval is reported wherever the
   matching statistic against earlier documents reaches the window length.

Hashes are used only for partitioning; words are compared as text, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse.llm.batches import (
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    to_list_array,
    expand_ranges,
    run_start_mask,
)
from quotehouse.llm.fm_index import FMIndex
from quotehouse.llm.frames import (
    select_texts_with_id,
    get_shuffle_partitions,
    unique_column_name,
)
from quotehouse.llm.words import Words, ngram_hashes
from quotehouse.sources.scratch import materialize

ANCHOR_WORDS = 6

_BATCH_BYTES = 2 << 20
_SHARD_BYTES = 1 << 19
_FREQUENT_IN_SLICE, _FREQUENT_OVERALL = 8, 512
_FREQUENT_FLAG = 1
_PASSAGE_SCHEMA = "route long, doc_id long, first_word int, n_words int, passage binary, also_at array<int>"


def find_repeated_intervals(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return possibly overlapping ``doc_id, first_word, n_words`` intervals that cover exactly the duplicate words.

    A word is a duplicate if it is part of ``window`` consecutive words that also occur in a document
    with a smaller ``doc_id``. Repetition within a document is ignored. ``docs`` is read twice and should
    be materialized, so that a retried task sees its rows in the same order.
    """
    texts = select_texts_with_id(docs)
    spans = texts.mapInArrow(
        partial(_find_anchor_spans, window=window),
        "anchor long, doc_id long, stretch long",
    )
    # Materialize so that the full anchor shuffle is neither retained nor recomputed after an executor is lost.
    shared_spans = materialize(
        _shared(spans)
        .groupBy("doc_id")
        .agg(F.collect_list("stretch").alias("stretches"))
    )
    # Sort so that a retried task deduplicates the same windows as the failed attempt.
    candidates = texts.join(
        shared_spans.hint("shuffle_hash"), "doc_id"
    ).sortWithinPartitions("doc_id")
    passages = candidates.mapInArrow(
        partial(_extract_passages, window=window), _PASSAGE_SCHEMA
    )
    sharded = passages.repartition(
        get_shuffle_partitions(docs), "route"
    ).sortWithinPartitions("route")
    # Spark's Arrow writer takes quadratic time over a long run of null lists.
    sharded = sharded.withColumn("also_at", F.coalesce("also_at", F.array()))
    return sharded.mapInArrow(
        partial(_search_shards, window=window),
        "doc_id long, first_word int, n_words int",
    )


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, counts: bool = False
) -> DataFrame:
    """Return ``docs`` with the words reported by ``find_repeated_intervals`` removed from ``text``.

    Each word is removed along with its trailing whitespace; the rest of the text is unchanged. All
    windows are matched against the original input, so the earliest copy of a passage is kept. ``counts``
    adds or replaces ``n_words`` (the word count before removal) and ``n_removed``.

    Null texts and texts shorter than a window are unchanged, and texts of any length are searched in
    full. Rows with a null ``doc_id`` are dropped. Rows that share an ID are treated as copies of the
    same row, and each receives the same result.
    """
    docs = docs.drop(*(["n_words", "n_removed"] if counts else [])).where(
        F.col("doc_id").isNotNull()
    )
    intervals_col = unique_column_name(docs, "cuts")
    grouped_intervals = find_repeated_intervals(docs, window).groupBy("doc_id")
    intervals_by_doc = grouped_intervals.agg(
        F.collect_list(F.struct("first_word", "n_words")).alias(intervals_col)
    )
    schema = StructType(
        [
            *docs.schema.fields,
            *(StructType.fromDDL("n_words long, n_removed long") if counts else []),
        ]
    )
    joined = docs.join(intervals_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(
        partial(_remove_intervals, cuts=intervals_col, names=schema.names), schema
    )


def _shared(spans: DataFrame) -> DataFrame:
    """Keep spans whose anchor occurs in multiple documents, and flag every span of a frequent anchor.

    When a task finds an anchor in many documents, only one flagged span keeps the anchor as its key and
    propagates the flag to that window partition. The others are already known to be shared and use
    per-document keys instead, which avoids skew.
    """
    span = F.col("stretch")
    anchor_window = Window.partitionBy("anchor")
    is_flagged = F.max(span.bitwiseAND(_FREQUENT_FLAG)).over(anchor_window) > 0
    is_frequent = is_flagged | (F.count("*").over(anchor_window) > _FREQUENT_OVERALL)
    is_shared = is_flagged | (
        F.min("doc_id").over(anchor_window) < F.max("doc_id").over(anchor_window)
    )
    flagged_span = span.bitwiseOR(is_frequent.cast("long"))
    return (
        spans.select("doc_id", flagged_span.alias("stretch"), is_shared.alias("shared"))
        .where("shared")
        .drop("shared")
    )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    minima, width = values.copy(), 1
    while width < size:
        shift = min(width, size - width)
        minima[:-shift] = np.minimum(minima[:-shift], minima[shift:])
        width += shift
    return minima


def _select_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window starting at each word; undefined where a full window does not fit.

    N-grams with their smallest word hash in the middle are preferred, then those with it at either end.
    Such n-grams tend to be spaced apart, so the anchor changes less often (Groot Koerkamp, Liu and Pibiri, 2025).
    """
    ngram_size = min(ANCHOR_WORDS, window)
    min_word_hash = _sliding_minimum(hashes, ngram_size)
    min_is_first, min_is_middle, min_is_last = (
        np.roll(hashes, -offset) == min_word_hash
        for offset in (0, (ngram_size - 1) // 2, ngram_size - 1)
    )
    priority = (~min_is_middle).astype(np.uint64) << np.uint64(63) | (
        ~(min_is_first | min_is_last)
    ).astype(np.uint64) << np.uint64(62)
    minimisers = _sliding_minimum(
        priority | ngram_hashes(hashes, ngram_size) >> np.uint64(2),
        window - ngram_size + 1,
    )
    # The low bits of a minimum are still uniformly distributed, and 48 bits keep collisions rare.
    return (minimisers & np.uint64((1 << 48) - 1)).view(np.int64)


def _find_anchor_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit each span bit-packed as its start word, 8 bits for its window count minus one, and ``_FREQUENT_FLAG``."""
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        words = Words(batch["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        starts = expand_ranges(words.bounds[:-1], window_counts)
        rows = np.repeat(np.arange(len(batch)), window_counts)
        anchors = _select_anchors(words.hashes(), window)[starts]
        # Repetitive text can keep the same anchor indefinitely, so spans are also split every 256 words.
        span_starts = np.flatnonzero(
            run_start_mask(rows, anchors, (starts - words.bounds[rows]) >> 8)
        )
        anchors = anchors[span_starts]
        rows = rows[span_starts]
        span_lengths = np.diff(span_starts, append=len(starts))
        spans = (starts[span_starts] - words.bounds[rows]) << 9 | (
            span_lengths - 1
        ) << 1

        order = np.argsort(anchors, kind="stable")
        is_group_start = run_start_mask(anchors[order])
        group_ids = np.cumsum(is_group_start) - 1
        doc_frequencies = np.bincount(
            group_ids[run_start_mask(group_ids, rows[order])], minlength=1
        )
        is_frequent = doc_frequencies[group_ids] >= _FREQUENT_IN_SLICE
        spans[order[is_frequent]] |= _FREQUENT_FLAG
        doc_ids = batch["doc_id"].to_numpy()[rows]
        rekey_indices = order[is_frequent & ~is_group_start]
        anchors[rekey_indices] = ~(doc_ids[rekey_indices] & (1 << 48) - 1)
        yield pa.record_batch({"anchor": anchors, "doc_id": doc_ids, "stretch": spans})


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit the text and partition key (``route``) of each span, or of each of its windows if its anchor is frequent."""
    for batch in split_batches(batches, "text", _BATCH_BYTES // 4):
        words = Words(batch["text"])
        spans = batch["stretches"].flatten().to_numpy()
        rows = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths().to_numpy()
        )
        starts = words.bounds[rows] + (spans >> 9)
        window_counts = (spans >> 1 & 0xFF) + 1
        is_frequent = spans & _FREQUENT_FLAG > 0
        in_bounds = starts + window_counts + window - 1 <= words.bounds[rows + 1]
        hashes = words.hashes()
        doc_ids = batch["doc_id"].to_numpy()

        unsplit_mask = in_bounds & ~is_frequent
        partition_keys = _select_anchors(hashes, window)[starts[unsplit_mask]]
        yield _build_passage_batch(
            words,
            doc_ids,
            partition_keys,
            rows[unsplit_mask],
            starts[unsplit_mask],
            window_counts[unsplit_mask] + window - 1,
            as_text=True,
        )

        split_mask = in_bounds & is_frequent
        if split_mask.any():
            yield from _deduplicate_windows(
                words,
                doc_ids,
                hashes,
                expand_ranges(starts[split_mask], window_counts[split_mask]),
                window,
            )


def _deduplicate_windows(
    words: Words,
    doc_ids: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate windows map-side, shuffling the text of only one copy from the earliest document in the batch.

    That copy's ``also_at`` lists the window's other positions in the same document.
    """
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    content_ids = (
        words.passages(starts, np.full(len(starts), window))
        .dictionary_encode()
        .indices.to_numpy()
    )
    min_doc_ids = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids[rows])
    is_duplicate = doc_ids[rows] > min_doc_ids[content_ids]

    earliest_indices = np.flatnonzero(~is_duplicate)[
        np.lexsort((rows[~is_duplicate], content_ids[~is_duplicate]))
    ]
    is_group_start = run_start_mask(
        content_ids[earliest_indices], rows[earliest_indices]
    )
    unique_indices = earliest_indices[is_group_start]
    repeat_indices = earliest_indices[~is_group_start]
    offsets = np.append(
        np.flatnonzero(is_group_start) - np.arange(len(unique_indices)),
        len(repeat_indices),
    )
    also_at = to_list_array(
        (starts - words.bounds[rows])[repeat_indices].astype(np.int32), offsets
    )
    partition_keys = ngram_hashes(hashes, window)[starts[unique_indices]].view(np.int64)
    unique_windows = _build_passage_batch(
        words,
        doc_ids,
        partition_keys,
        rows[unique_indices],
        starts[unique_indices],
        np.full(len(unique_indices), window),
        as_text=True,
    )
    yield unique_windows.drop_columns("also_at").append_column("also_at", also_at)

    duplicate_starts = np.sort(starts[is_duplicate])
    run_starts = np.flatnonzero(
        run_start_mask(
            duplicate_starts - np.arange(len(duplicate_starts)),
            np.sort(rows[is_duplicate]),
        )
    )
    rows = np.sort(rows[is_duplicate])[run_starts]
    n_words = np.diff(run_starts, append=len(duplicate_starts)) + window - 1
    yield _build_passage_batch(
        words,
        doc_ids,
        doc_ids[rows],
        rows,
        duplicate_starts[run_starts],
        n_words,
        as_text=False,
    )


def _build_passage_batch(
    words: Words,
    doc_ids: np.ndarray,
    partition_keys: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    as_text: bool,
) -> pa.RecordBatch:
    """Build a batch of passage rows. A row without text is a known duplicate and skips the index search."""
    return pa.record_batch(
        {
            "route": partition_keys,
            "doc_id": doc_ids[rows],
            "first_word": (starts - words.bounds[rows]).astype(np.int32),
            "n_words": lengths.astype(np.int32),
            "passage": (
                words.passages(starts, lengths)
                if as_text
                else pa.nulls(len(rows), pa.binary())
            ),
            "also_at": pa.nulls(len(rows), pa.list_(pa.int32())),
        }
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shard in _split_into_shards(batches):
        is_known_duplicate = pc.is_null(shard["passage"])
        yield shard.filter(is_known_duplicate).select(
            ["doc_id", "first_word", "n_words"]
        )
        if is_known_duplicate.false_count:
            yield _search(shard.filter(pc.invert(is_known_duplicate)), window)


def _split_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's sorted rows into size-bounded shards, keeping rows with the same ``route`` together."""
    buffer = []
    for chunk in split_batches(batches, "passage", _SHARD_BYTES):
        partition_keys = chunk["route"].to_numpy()
        last_key_start = np.searchsorted(partition_keys, partition_keys[-1])
        if last_key_start:
            yield pa.concat_batches([*buffer, chunk.slice(0, last_key_start)])
            buffer = []
        buffer.append(chunk.slice(last_key_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _search(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Index a shard's distinct passages and return the intervals of its rows that match earlier documents."""
    encoded = shard["passage"].dictionary_encode()
    words = Words(encoded.dictionary)
    passage_ids = encoded.indices.to_numpy().astype(np.int64)
    words_and_gaps = to_binary_array(
        words.data, np.stack([words.starts, words.ends], axis=1).ravel()
    )
    symbols = (
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        .dictionary_encode()
        .indices.to_numpy()
        + 1
    )
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1]
    min_doc_ranks = np.full(len(words.counts), len(doc_ranks))
    np.minimum.at(min_doc_ranks, passage_ids, doc_ranks)
    index = FMIndex(symbols, words.counts, min_doc_ranks)

    # For a given passage, all documents after the earliest one have the same matches, so they share a query.
    queries, query_ids = np.unique(
        passage_ids * 2 + (doc_ranks > min_doc_ranks[passage_ids]), return_inverse=True
    )
    lengths = words.counts[queries // 2]
    query_symbols = symbols[expand_ranges(words.bounds[queries // 2], lengths)]
    match_lengths = _window_matching_statistics(
        index, query_symbols, lengths, min_doc_ranks[queries // 2] + queries % 2, window
    )

    # Keep only maximal matches: one that is contained in the previous word's match is redundant.
    query_offsets = lengths_to_offsets(lengths)
    maximal_starts = np.flatnonzero(
        (match_lengths >= window) & (match_lengths >= np.append(0, match_lengths[:-1]))
    )
    match_offsets = np.searchsorted(maximal_starts, query_offsets)
    match_counts = np.diff(match_offsets)[query_ids]
    rows = np.repeat(np.arange(len(shard)), match_counts)
    positions = maximal_starts[expand_ranges(match_offsets[query_ids], match_counts)]
    first_word = (
        shard["first_word"].to_numpy()[rows]
        + positions
        - query_offsets[query_ids[rows]]
    )
    also_at = shard["also_at"].take(rows)
    match_indices = np.append(np.arange(len(rows)), also_at.value_parent_indices())
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(rows[match_indices]),
            "first_word": np.append(first_word, also_at.flatten()).astype(np.int32),
            "n_words": match_lengths[positions[match_indices]].astype(np.int32),
        }
    )


def _window_matching_statistics(
    index: FMIndex,
    symbols: np.ndarray,
    lengths: np.ndarray,
    rank_limits: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the matching statistic at each word where a full window starts, and 0 elsewhere.

    The number of search steps equals the longest query length, so long queries are split into overlapping
    chunks. Matches are truncated at the end of a chunk, but every window fits in the chunk it starts in.
    """
    chunk_counts = lengths // window
    query_ids = np.repeat(np.arange(len(lengths)), chunk_counts)
    chunk_offsets = expand_ranges(0 * chunk_counts, chunk_counts) * window
    chunk_starts = lengths_to_offsets(lengths)[query_ids] + chunk_offsets
    chunk_lengths = np.minimum(lengths[query_ids] - chunk_offsets, 2 * window - 1)
    chunk_statistics = index.matching_statistics(
        symbols[expand_ranges(chunk_starts, chunk_lengths)],
        chunk_lengths,
        rank_limits[query_ids],
    )
    statistics = np.zeros(len(symbols), np.int64)
    window_counts = chunk_lengths - window + 1
    statistics[expand_ranges(chunk_starts, window_counts)] = chunk_statistics[
        expand_ranges(lengths_to_offsets(chunk_lengths)[:-1], window_counts)
    ]
    return statistics


def _remove_intervals(
    batches: Iterator[pa.RecordBatch], cuts: str, names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES // 2):
        words, intervals = Words(batch["text"]), batch[cuts].flatten()
        row = np.repeat(
            np.arange(len(batch)), batch[cuts].value_lengths().fill_null(0).to_numpy()
        )
        starts = np.minimum(
            words.bounds[row] + intervals.field("first_word").to_numpy(),
            words.bounds[row + 1],
        )
        ends = np.minimum(
            starts + intervals.field("n_words").to_numpy(), words.bounds[row + 1]
        )
        n_bins = words.bounds[-1] + 1
        is_removed = (
            np.cumsum(
                np.bincount(starts, minlength=n_bins)
                - np.bincount(ends, minlength=n_bins)
            )[:-1]
            > 0
        )

        texts, n_removed = batch["text"].cast(pa.binary()).to_pylist(), np.diff(
            lengths_to_offsets(is_removed)[words.bounds]
        )
        for row in np.flatnonzero(n_removed):
            word_slice = slice(words.bounds[row], words.bounds[row + 1])
            byte_offsets = np.append(
                words.starts[word_slice] - words.text_starts[row], len(texts[row])
            )
            boundaries = [
                0,
                *byte_offsets[
                    np.flatnonzero(
                        np.diff(is_removed[word_slice], prepend=False, append=False)
                    )
                ],
                len(texts[row]),
            ]
            texts[row] = b"".join(
                texts[row][start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        columns = dict(zip(batch.schema.names, batch.columns))
        columns["text"] = pa.array(texts, pa.binary()).cast(batch["text"].type)
        yield pa.record_batch(
            {
                name: ({"n_words": words.counts, "n_removed": n_removed} | columns)[
                    name
                ]
                for name in names
            }
        )

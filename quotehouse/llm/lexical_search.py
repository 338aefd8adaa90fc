"""Exact BM25 ranking using a K^2-treap over each shard's term-document matrix.

A shard is a run of consecutive documents within one partition, so indexing does not shuffle text.
Its matrix has one row per term and one column per document, and stores impact scores. Rows are
sorted by document frequency and then by first document, which puts rare terms on a diagonal and
leaves most cells empty. The index is a table of shards that can be persisted and searched repeatedly.

Queries are routed, in blocks of bounded size, only to shards that contain one of their terms, and
each shard returns its local top-k documents. Term weights and length statistics are computed over
the whole corpus, so results don't depend on how it is sharded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.batches import split_batches, rebatch_by_size, run_start_mask
from quotehouse.llm.frames import select_texts_with_id, ensure_parallelism
from quotehouse.llm.k2_treap import K2Treap
from quotehouse.llm.tiles import search_in_tiles
from quotehouse.llm.words import LETTERS_AND_DIGITS, Words
from quotehouse.operators.joins import skew_join
from quotehouse.operators.selection import top_per_key
from quotehouse.sources.scratch import materialize

_BATCH_BYTES = 1 << 20
_SHARD_SCHEMA = "doc_ids array<long>, terms array<binary>, frequencies array<int>, treap array<binary>"
_RESULT_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores don't depend on summation order. k1 is in tenths and b in hundredths."""

    k1: int = 8
    b: int = 90

    def weight(self, documents: int, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return F.floor(1000 * F.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def length_norms(
        self, lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return each document's length normalisation, ``1 - b + b * length / mean_length``, in hundredths."""
        return (
            100 - self.b + lengths.astype(object) * (self.b * documents) // terms
        ).astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1 * length_norms)
        )


def build_index(
    docs: DataFrame, bm25: Bm25 = Bm25(), shard_bytes: int = 16 << 20
) -> DataFrame:
    """Index all terms in ``doc_id, text``, returning one row per ``shard`` of up to about ``shard_bytes`` of text.

    Each row holds the shard's ``doc_ids``, its ``terms`` with their document ``frequencies``, and the ``treap``.
    Texts are tokenised on ASCII whitespace, control characters and punctuation, with A to Z lower-cased.

    Texts are never truncated. Rows with a null ``doc_id``, a null text or no terms are neither indexed
    nor counted. Duplicate rows are indexed as separate documents.
    """
    texts = ensure_parallelism(select_texts_with_id(docs))
    partial_counts = texts.select("text").mapInArrow(
        _count_terms, "documents long, terms long"
    )
    num_docs, num_terms = partial_counts.agg(F.sum("documents"), F.sum("terms")).first()
    build_fn = partial(
        _build_shards,
        bm25=bm25,
        documents=num_docs,
        terms=num_terms,
        shard_bytes=shard_bytes,
    )
    # Materialize so that the shard ids are stable, since the search uses them as a join key.
    return materialize(
        texts.mapInArrow(build_fn, _SHARD_SCHEMA).withColumn(
            "shard", F.monotonically_increasing_id()
        )
    )


def search(
    index: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_queries: int = 2048,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` documents of each ``item_id, text`` query.

    Only documents that score above 0 are returned. Query terms are deduplicated, and ties are broken by
    the smaller ``doc_id``. Each task searches a shard for about ``block_queries`` items.

    An item whose text is null or has no indexed terms returns no results. Rows with a null ``item_id``
    are dropped, and rows that share an ``item_id`` are merged into one query with all their terms.
    """
    texts = items.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset=["item_id"])
    query_terms = materialize(
        texts.mapInArrow(_extract_query_terms, "item_id long, term binary").distinct()
    )
    entries = F.posexplode(
        F.arrays_zip(
            F.col("terms").alias("term"), F.col("frequencies").alias("frequency")
        )
    )
    vocabulary = index.select("shard", entries.alias("row", "entry")).select(
        "shard", "row", "entry.*"
    )
    matched_terms = materialize(
        vocabulary.join(query_terms.select("term").distinct(), "term")
    )

    num_docs = index.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    weights = matched_terms.groupBy("term").agg(
        bm25.weight(num_docs, F.sum("frequency")).alias("weight")
    )
    weighted_terms = skew_join(
        query_terms, weights.where(F.col("weight") > 0), ["term"]
    )
    # Both sides are materialized so Spark can split the skewed join on a term common to all items and shards.
    grouped_terms = (
        materialize(weighted_terms)
        .join(matched_terms, "term")
        .groupBy("shard", "item_id")
    )
    queries = materialize(
        grouped_terms.agg(F.collect_list(F.struct("row", "weight")).alias("paths"))
    )

    shards = index.select("shard", "doc_ids", "treap")
    hits = search_in_tiles(
        shards, queries, partial(_ShardSearcher, k=k), _RESULT_SCHEMA, block_queries
    )
    return top_per_key(hits, ["item_id"], "score desc, doc_id", k, "rank").select(
        "item_id", "rank", "doc_id", "score"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        counts = Words(batch["text"], LETTERS_AND_DIGITS).counts
        yield pa.record_batch(
            {"documents": [np.count_nonzero(counts)], "terms": [counts.sum()]}
        )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        words = Words(batch["text"], LETTERS_AND_DIGITS)
        item_ids = np.repeat(batch["item_id"].to_numpy(), words.counts)
        yield pa.record_batch({"item_id": item_ids, "term": words.spellings()})


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    bm25: Bm25,
    documents: int,
    terms: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", shard_bytes):
        shard = batch.sort_by("doc_id")
        words = Words(shard["text"], LETTERS_AND_DIGITS)
        lengths = words.counts[words.counts > 0]
        if not len(lengths):
            continue
        encoded_terms = words.spellings().dictionary_encode()
        keys = encoded_terms.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
            np.arange(len(lengths)), lengths
        )
        keys.sort()
        starts = np.flatnonzero(run_start_mask(keys))
        term_ids = keys[starts] >> 32
        doc_idx = keys[starts] & 0xFFFFFFFF
        term_freqs = np.diff(starts, append=len(keys))

        doc_freqs = np.bincount(term_ids)
        row_to_term = np.argsort(-doc_freqs, kind="stable")
        impacts = bm25.impacts(
            term_freqs, bm25.length_norms(lengths, documents, terms)[doc_idx]
        )
        treap = K2Treap.build(np.argsort(row_to_term)[term_ids], doc_idx, impacts)
        columns = {
            "doc_ids": shard["doc_id"].filter(words.counts > 0),
            "terms": encoded_terms.dictionary.take(row_to_term),
            "frequencies": pa.array(doc_freqs[row_to_term], pa.int32()),
            "treap": pa.array(treap.to_buffers(), pa.binary()),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in columns.items()
            }
        )


class _ShardSearcher:
    def __init__(self, shard: pa.RecordBatch, k: int):
        self._doc_ids = shard["doc_ids"].flatten().to_numpy()
        self._k = k
        self._treap = K2Treap.from_buffers(shard["treap"].flatten().to_pylist())

    def __call__(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        query_vectors = (
            [field.to_numpy() for field in terms.values.flatten()]
            for terms in queries["paths"]
        )
        doc_idx, scores = zip(
            *(
                self._treap.top_columns(rows.astype(np.int64), w, self._k)
                for rows, w in query_vectors
            )
        )
        item_ids = np.repeat(queries["item_id"].to_numpy(), list(map(len, doc_idx)))
        doc_ids = self._doc_ids[np.concatenate(doc_idx)]
        return pa.record_batch(
            {"item_id": item_ids, "doc_id": doc_ids, "score": np.concatenate(scores)}
        )

"""Find benchmark items inside documents of any length, using size-partitioned MinHash containment search.

An item's signature consists of its smallest shingle hashes, split into bands. A document of any
length that contains a fraction t of the item contains each min-hash with probability t (Broder,
1997), and so a band of r rows with probability t**r. Items are partitioned by size and, as in LSH
Ensemble (Zhu et al., 2016), each partition uses the strictest banding its size allows. A document
that matches a full band becomes a candidate and is verified by exact shingle containment.

The corpus is scanned once, regardless of benchmark size. Two bounded-size Bloom filters drop
irrelevant shingles before the shuffle, and the remaining steps are joins on hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.batches import (
    split_batches,
    lengths_to_offsets,
    to_list_array,
    expand_ranges,
)
from quotehouse.llm.frames import (
    PortableBroadcast,
    select_texts_with_id,
    unique_column_name,
)
from quotehouse.llm.words import LETTERS_AND_DIGITS, Words, shingle_sets
from quotehouse.operators.joins import skew_join
from quotehouse.sources.scratch import materialize

MISS_RATE = 1e-6
# Scripts written without spaces, where each character is tokenised as a word.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"

_SLICE_BYTES = 1 << 20
_MAX_BLOOM_WORDS = 1 << 21
_BLOOM_SHIFTS = (22, 28, 34, 40)
_SUSPECTS = "doc_id long, digest binary, probes array<long>, held array<long>"


def choose_lsh_bands(size: int, threshold: float) -> tuple[int, int]:
    """Return ``(bands, rows)`` with a false negative rate of at most ``MISS_RATE`` for an item of ``size`` shingles.

    Each size partition spans one power of two to the next. More rows per band stop common phrases
    from producing candidates, but require more min-hashes. Small items are never missed, because
    their signature has one more hash than a matching document can be missing.
    """
    min_size = 1 << size.bit_length() - 1
    for rows in (4, 3, 2, 1):
        bands = (
            1
            if threshold == 1
            else math.ceil(math.log(MISS_RATE) / math.log1p(-(threshold**rows)))
        )
        if rows > 1 and bands * rows <= min_size:
            return bands, rows
    return min(bands, size - math.ceil(threshold * size - 1e-9) + 1, size), 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, item_id, shared_shingles, item_shingles, containment`` for each item found in a document.

    An item matches if at least a ``threshold`` fraction of its distinct word shingles occur anywhere
    in the document. An item shorter than one shingle matches if its words occur consecutively.
    Matching ignores case, punctuation and differences in Unicode normalisation.

    Null texts and texts without words match nothing. Rows with a null id are dropped from both inputs.
    Duplicate items count once, while duplicate document rows produce duplicate matches.
    """
    items = benchmark.where(F.col("item_id").isNotNull())
    candidate_docs, matches = _search(
        select_texts_with_id(docs), items, shingle_words, threshold
    )
    return (
        candidate_docs.select("doc_id", "digest").join(matches, "digest").drop("digest")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, unchanged. Ids are ignored and null texts are kept."""
    texts = docs.select(F.lit(0).alias("doc_id"), "text")
    items = benchmark.select(F.lit(0).alias("item_id"), "text")
    _, matches = _search(select_texts_with_id(texts), items, shingle_words, threshold)
    digest_col = unique_column_name(docs, "digest")
    contaminated = matches.select(F.col("digest").alias(digest_col))
    return docs.join(
        contaminated, F.unhex(F.sha2(_text(), 256)) == F.col(digest_col), "left_anti"
    )


def _search(
    texts: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate documents, with ``doc_id`` and text ``digest``, and the verified matches per digest."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a share above 0 and up to 1")
    distinct_items = benchmark.select(F.col("item_id").cast("long"), _text()).distinct()
    signatures = distinct_items.mapInArrow(
        partial(_compute_signatures, shingle_words=shingle_words, threshold=threshold),
        "item_id long, width long, bands long, rows long, shingles array<long>",
    )
    items = materialize(signatures.withColumn("item", F.monotonically_increasing_id()))
    signature = F.slice("shingles", 1, (F.col("bands") * F.col("rows")).cast("int"))
    banded = items.select(
        "item", "rows", F.posexplode(signature).alias("place", "value")
    )
    banded = banded.withColumn("band", F.floor(F.col("place") / F.col("rows"))).drop(
        "place"
    )

    widths, count = items.agg(F.collect_set("width"), F.sum(F.size("shingles"))).first()
    filters = [
        _BloomFilter.of(values, count or 0)
        for values in (banded, items.select(F.explode("shingles").alias("value")))
    ]
    probe = partial(
        _probe_bloom_filters,
        widths=widths,
        filters=PortableBroadcast(texts.sparkSession, filters),
    )
    candidate_docs = materialize(
        texts.select("doc_id", _text()).mapInArrow(probe, _SUSPECTS)
    )

    deduped = candidate_docs.drop("doc_id").distinct()
    hash_hits = deduped.select("digest", F.explode("probes").alias("value")).join(
        banded, "value"
    )
    band_hits = (
        hash_hits.groupBy("digest", "item", "rows", "band")
        .count()
        .where(F.col("count") == F.col("rows"))
    )
    candidate_pairs = materialize(
        band_hits.select("digest", "item")
        .distinct()
        .join(deduped.drop("probes"), "digest")
    )
    overlaps = skew_join(candidate_pairs, items, ["item"]).select(
        "digest",
        "item_id",
        F.size(F.array_intersect("held", "shingles"))
        .cast("long")
        .alias("shared_shingles"),
        F.size("shingles").cast("long").alias("item_shingles"),
    )
    matches = overlaps.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )
    return candidate_docs, materialize(matches.where(F.col("containment") >= threshold))


def _text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


class _BloomFilter:
    """Blocked Bloom filter that sets four bits in one word per hash. Overfilling it only adds false positives."""

    def __init__(self, words: np.ndarray):
        self._words = words

    @classmethod
    def of(cls, values: DataFrame, count: int) -> _BloomFilter:
        words = np.zeros(min(1 << (8 * count).bit_length(), _MAX_BLOOM_WORDS), np.int64)
        value = F.col("value")
        positions = (
            F.shiftright(value, shift).bitwiseAND(63).cast("int")
            for shift in _BLOOM_SHIFTS
        )
        mask = reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", F.lit(1).cast("long"), pos)
                for pos in positions
            ),
        )
        nonzero_words = (
            values.groupBy(value.bitwiseAND(len(words) - 1))
            .agg(F.bit_or(mask))
            .toArrow()
        )
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def passing(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of the values that may be in the filter."""
        words = self._words.take(values & len(self._words) - 1)
        indices = np.flatnonzero(words)
        for shift in _BLOOM_SHIFTS:
            indices = indices[
                words[indices] >> (values[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def _words(texts: pa.Array) -> Words:
    """Tokenise ``texts``. Only non-ASCII texts go through the slower Unicode normalisation."""
    is_non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
    normalised = pc.utf8_lower(pc.utf8_normalize(texts.filter(is_non_ascii), "NFKD"))
    cleaned = pc.replace_substring_regex(
        normalised, r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " "
    )
    spaced = pc.replace_substring_regex(cleaned, UNSPACED, r" \0 ")
    return Words(pc.replace_with_mask(texts, is_non_ascii, spaced), LETTERS_AND_DIGITS)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each item's banding and sorted shingle hashes. The first ``bands * rows`` hashes are its signature."""
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        words = _words(batch["text"])
        widths = np.minimum(words.counts, shingle_words)
        for width in np.unique(widths[widths > 0]):
            indices, (shingles, offsets) = np.flatnonzero(
                widths == width
            ), shingle_sets(words, width)
            sizes = np.diff(offsets)[indices]
            bands, rows = zip(
                *(choose_lsh_bands(size, threshold) for size in sizes.tolist())
            )
            sets = to_list_array(
                shingles[expand_ranges(offsets[indices], sizes)].view(np.int64),
                lengths_to_offsets(sizes),
            )
            columns = {
                "width": widths[indices],
                "bands": bands,
                "rows": rows,
                "shingles": sets,
            }
            yield pa.record_batch({"item_id": batch["item_id"].take(indices)} | columns)


def _probe_bloom_filters(
    batches: Iterator[pa.RecordBatch],
    widths: Sequence[int],
    filters: PortableBroadcast[list[_BloomFilter]],
) -> Iterator[pa.RecordBatch]:
    """Yield the documents with at least one shingle that passes both Bloom filters.

    ``probes`` lists the shingles that may be in a signature, and ``held`` all that may be in an item.
    """
    signature_filter, item_filter = filters.load()
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        words = _words(batch["text"])
        rows = np.empty(0, np.int64)
        hashes = np.empty(0, np.int64)
        for width in sorted(widths):
            shingles, offsets = shingle_sets(words, width)
            hits = item_filter.passing(shingles.view(np.int64))
            rows = np.append(rows, np.searchsorted(offsets, hits, "right") - 1)
            hashes = np.append(hashes, shingles.view(np.int64)[hits])
        order = np.argsort(rows, kind="stable")
        rows, hashes = rows[order], hashes[order]
        probes = signature_filter.passing(hashes)
        row_bounds = np.arange(len(batch) + 1)
        candidates = np.unique(rows[probes])
        digests = [
            hashlib.sha256(text.encode()).digest()
            for text in batch["text"].take(candidates).to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(candidates),
                "digest": pa.array(digests, pa.binary()),
                "probes": to_list_array(
                    hashes[probes], np.searchsorted(rows[probes], row_bounds)
                ).take(candidates),
                "held": to_list_array(hashes, np.searchsorted(rows, row_bounds)).take(
                    candidates
                ),
            }
        )

"""Near-duplicate clustering by min-max hashing (Ji et al., 2013), verified on full shingle sets.

Each permutation of the shingles gives two signature values, its minimum and its maximum. Each
matches between two sets with probability equal to their Jaccard similarity, so a signature needs
half the hashing of plain MinHash. Signatures are split into LSH bands, and documents that share a
band are candidates. No step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each candidate is compared with the leader (smallest id) of its buckets, which resolves most clusters.
3. Where a bucket still contains many clusters, as with templated pages, members with too many
   shingles exclusive to their own cluster to match any other are pruned without a comparison.
4. The rest are compared across clusters in tiles of bounded size, each by one matrix product, and a
   tile emits only the edges that merge clusters.

Aggregates are materialized before they are joined back, which lets Spark split skewed joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.names import column
from quotehouse.llm.batches import (
    split_batches,
    lengths_to_offsets,
    split_by_group,
    to_list_array,
    iter_run_bounds,
    expand_ranges,
)
from quotehouse.llm.frames import select_texts_with_id, get_shuffle_partitions
from quotehouse.llm.words import LOWER_CASE, Words, ngram_hashes, mix64, shingle_sets
from quotehouse.operators.components import connected_components
from quotehouse.sources.scratch import ScratchDir, materialize

_SLICE_BYTES = 1 << 19
_BLOCK_ROWS = 256
_COMMON_IN_TILE = 16
_MATRIX_COLUMNS = 4096


class MinMaxHasher:
    """Compute signatures of ``bands * rows`` values from half as many permutations."""

    def __init__(self, bands: int, rows: int, seed: int = 0):
        if bands % 2:
            raise ValueError(
                "Half the bands hold minima and half maxima, so their number must be even"
            )
        self.bands, self.rows = bands, rows
        self._factors = (
            np.random.default_rng(seed).integers(
                1 << 32, size=bands * rows // 2, dtype=np.uint32
            )
            | 1
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of minima followed by maxima per non-empty set, given the sets' start offsets."""
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        extrema = np.empty((2, len(self._factors), len(starts)), np.uint32)
        for index, factor in enumerate(self._factors):
            np.multiply(values, factor, out=permuted)
            np.minimum.reduceat(permuted, starts, out=extrema[0, index])
            np.maximum.reduceat(permuted, starts, out=extrema[1, index])
        return extrema.reshape(self.bands * self.rows, len(starts)).T

    def band_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per non-empty set. No band has both the min and max of a permutation."""
        values = self.signatures(shingles, starts).astype(np.uint64).ravel()
        keys = ngram_hashes(values, self.rows)[:: self.rows].reshape(
            len(starts), self.bands
        )
        return mix64(keys + np.arange(self.bands, dtype=np.uint64)).view(np.int64)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 40,
    rows: int = 6,
    block_shingles: int = 200_000,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows, returning ``doc_id, n_shingles, component_id, kept`` for each.

    Two documents match if their sets of word shingles, with A to Z lower-cased, have a Jaccard
    similarity of at least ``min_percent``. ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags that document. With the default bands, a pair at exactly 80% has a
    false negative rate of five in a million. Each tile compares two blocks of up to about
    ``block_shingles`` shingles.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null text or one without
    words has an empty set and matches nothing. Texts are never truncated. Rows with a null ``doc_id``
    are dropped; rows that share a ``doc_id`` are treated as one document and are all returned.
    """
    texts = select_texts_with_id(docs)
    hasher = MinMaxHasher(bands, rows)
    sketch_fn = partial(_compute_sketches, size=shingle_words, hasher=hasher)
    sketches = materialize(
        texts.mapInArrow(
            sketch_fn,
            "doc_id long, n_shingles long, fingerprint binary, keys array<long>",
        )
    )
    by_fingerprint = sketches.where(F.col("n_shingles") > 0).groupBy("fingerprint")
    deduped = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), F.any_value("keys").alias("keys")
        )
    )

    with ScratchDir(docs.sparkSession) as scratch:
        members = scratch.keep(_find_candidate_buckets(deduped, scratch))
        candidates = texts.join(
            members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id"
        )
        shingle_fn = partial(_add_shingle_sets, size=shingle_words)
        sets = scratch.keep(
            candidates.mapInArrow(
                shingle_fn, "doc_id long, size long, shingles array<long>"
            )
        )
        roots = connected_components(
            scratch.keep(_link_to_bucket_leaders(members, sets, min_percent))
        )
        sizes = sets.select("doc_id", "size").distinct()
        cells = scratch.keep(
            _find_unresolved_cells(members, roots, scratch).join(sizes, "doc_id")
        )
        if not cells.isEmpty():
            cells = _prune_unmatchable_members(
                cells, sets, min_percent, block_shingles, scratch
            )
            new_edges = scratch.keep(
                _links_across_classes(cells, sets, min_percent, block_shingles, scratch)
            )
            roots = (
                roots
                if new_edges.isEmpty()
                else connected_components(roots.union(new_edges))
            )

    canonical_ids = deduped.select("fingerprint", F.col("doc_id").alias("first_copy"))
    assignments = sketches.drop("keys").join(canonical_ids, "fingerprint", "left")
    assignments = assignments.withColumn(
        "node", F.coalesce("first_copy", "doc_id")
    ).join(roots, "node", "left")
    component_id = F.coalesce("parent", "node")
    return assignments.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row with the smallest ``doc_id`` per cluster.

    Texts without words are all kept. Rows with a null ``doc_id`` are dropped.
    """
    canonical_ids = (
        cluster_near_duplicates(docs, shingle_words, min_percent)
        .where("kept")
        .select("doc_id")
    )
    deduped = docs.join(
        canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return deduped.select(*map(column, docs.columns))


def _find_candidate_buckets(sketches: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``key, doc_id, leader`` for buckets with multiple members, where ``leader`` is the smallest id."""
    entries = sketches.select(F.explode("keys").alias("key"), "doc_id")
    buckets = entries.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    candidate_buckets = scratch.keep(
        buckets.where(F.col("leader") < F.col("last")).drop("last")
    )
    return entries.join(candidate_buckets.hint("shuffle_hash"), "key")


def _link_to_bucket_leaders(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Compare each document with its smallest and its most frequent bucket leader, and return matching pairs."""
    by_doc = members.where(F.col("doc_id") != F.col("leader")).groupBy("doc_id")
    doc_leaders = by_doc.agg(
        F.array_distinct(F.array(F.min("leader"), F.mode("leader", True))).alias(
            "leaders"
        )
    )
    doc_sets = sets.select("doc_id", "shingles").join(
        doc_leaders.hint("shuffle_hash"), "doc_id"
    )
    leader_sets = sets.select(
        F.col("doc_id").alias("leader"), F.col("shingles").alias("theirs")
    )
    pairs = doc_sets.select(
        "doc_id", "shingles", F.explode("leaders").alias("leader")
    ).join(leader_sets, "leader")
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("theirs")
    return pairs.where(
        _meets_jaccard_threshold(overlap, total_size, min_percent)
    ).select("doc_id", "leader")


def _find_unresolved_cells(
    members: DataFrame, roots: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return ``cell, doc_id, root`` for the members of buckets that span multiple clusters.

    A cell is the union of such buckets with the same smallest cluster id. Every candidate pair not yet
    known to be connected shares a cell, and the many buckets that hold the same documents are merged.
    """
    labelled = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.select(
        "key", "doc_id", F.coalesce("parent", "doc_id").alias("root")
    )
    buckets = labelled.groupBy("key").agg(
        F.min("root").alias("cell"), F.max("root").alias("last")
    )
    unresolved_buckets = scratch.keep(buckets.where(F.col("cell") < F.col("last")))
    return (
        labelled.join(unresolved_buckets, "key")
        .select("cell", "doc_id", "root")
        .distinct()
    )


def _blocks(cells: DataFrame, block_shingles: int) -> DataFrame:
    """Return each cell's largest cluster (``heaviest``) and block counts for it (``inner``) and the rest (``outer``)."""
    load = F.greatest("size", F.lit(block_shingles // _BLOCK_ROWS))
    clusters = cells.groupBy("cell", "root").agg(F.sum(load).alias("load"))
    loads = clusters.groupBy("cell").agg(
        F.max(F.struct("load", "root")).alias("heaviest"), F.sum("load").alias("load")
    )
    return loads.select(
        "cell",
        F.col("heaviest.root").alias("heaviest"),
        F.ceil((F.col("load") - F.col("heaviest.load")) / block_shingles).alias(
            "outer"
        ),
        F.ceil(F.col("heaviest.load") / block_shingles).alias("inner"),
    )


def _prune_unmatchable_members(
    cells: DataFrame,
    sets: DataFrame,
    min_percent: int,
    block_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Drop members of large cells that cannot match another cluster. Pruning is exact and takes linear time.

    Shingles exclusive to one cluster count towards the union but never the intersection. The upper
    bound on a member's similarity assumes a match that has all of its non-exclusive shingles and as
    few exclusive ones as any member of the cell.
    """
    large_cells = scratch.keep(_blocks(cells, block_shingles).where(F.col("outer") > 1))
    if large_cells.isEmpty():
        return cells
    members = cells.join(large_cells, "cell", "left_semi")
    postings = members.select("doc_id", "root").distinct().join(sets, "doc_id")
    postings = postings.select(
        "doc_id", "root", "size", F.explode("shingles").alias("shingle")
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_shared")
    )
    shared_counts = (
        postings.join(scratch.keep(shingle_flags.where("is_shared")), "shingle")
        .groupBy("doc_id", "size")
        .count()
    )
    num_exclusive = F.greatest(F.col("size") - F.col("count"), F.lit(0))
    member_counts = scratch.keep(
        members.join(shared_counts, ["doc_id", "size"]).withColumn("own", num_exclusive)
    )
    min_exclusive = scratch.keep(
        member_counts.groupBy("cell").agg(F.min("own").alias("fewest"))
    )
    max_overlap = F.col("size") - F.col("own")
    can_match = _meets_jaccard_threshold(
        max_overlap, F.col("size") + max_overlap + F.col("fewest"), min_percent
    )
    candidates = member_counts.join(min_exclusive, "cell").where(can_match)
    return scratch.keep(
        cells.join(large_cells, "cell", "left_anti").unionByName(
            candidates.select(*cells.columns)
        )
    )


def _links_across_classes(
    cells: DataFrame,
    sets: DataFrame,
    min_percent: int,
    block_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Split each cell into blocks and compare them pairwise, skipping block pairs within its largest cluster."""
    in_largest = F.col("root") == F.col("heaviest")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(in_largest, F.col("outer") + F.pmod(doc_hash, "inner")).otherwise(
        F.pmod(doc_hash, "outer")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.col("outer") + F.when(in_largest, 0).otherwise(F.col("inner")) - 1
    )
    members = cells.join(scratch.keep(_blocks(cells, block_shingles)), "cell").join(
        sets, ["doc_id", "size"]
    )
    replicated = members.withColumn("block", block).withColumn(
        "partner", F.explode(paired_blocks)
    )
    tile_id = F.xxhash64(
        "cell", F.least("block", "partner"), F.greatest("block", "partner")
    )
    tiles = replicated.select(tile_id.alias("tile"), "root", "shingles")
    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles), "tile"
    ).sortWithinPartitions("tile", "root")
    return partitioned.mapInArrow(
        partial(_compare_tiles, min_percent=min_percent), "node long, parent long"
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, min_percent: int
) -> Column | np.ndarray:
    """Check that Jaccard similarity is at least ``min_percent``, given the intersection size and summed set sizes."""
    return (100 + min_percent) * overlap >= min_percent * total_size


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], size: int, hasher: MinMaxHasher
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        shingles, offsets = shingle_sets(Words(batch["text"], LOWER_CASE), size)
        non_empty = np.diff(offsets) > 0
        keys = hasher.band_keys(shingles, offsets[:-1][non_empty])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
                "keys": to_list_array(
                    keys.ravel(), lengths_to_offsets(non_empty * hasher.bands)
                ),
            }
        )


def _add_shingle_sets(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        shingles, offsets = shingle_sets(Words(batch["text"], LOWER_CASE), size)
        sets = to_list_array(shingles.view(np.int64), offsets)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "size": np.diff(offsets), "shingles": sets}
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    edges = []
    for _, chunks in groupby(split_by_group(batches, "tile"), itemgetter(0)):
        edges += _find_spanning_edges(
            pa.concat_batches([chunk for _, chunk in chunks]), min_percent
        )
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    yield pa.record_batch({"node": endpoints[:, 0], "parent": endpoints[:, 1]})


def _find_spanning_edges(
    tile: pa.RecordBatch, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the clusters connected by matches within a tile."""
    roots = tile["root"].to_numpy().copy()
    overlaps = intersection_sizes(tile["shingles"])
    is_match = _meets_jaccard_threshold(
        overlaps, np.add.outer(overlaps.diagonal(), overlaps.diagonal()), min_percent
    )
    for row in np.flatnonzero((is_match & (roots[:, None] != roots)).any(axis=1)):
        for other_root in np.unique(roots[is_match[row] & (roots != roots[row])]):
            yield roots[row], other_root
            roots[roots == other_root] = roots[row]


def intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    Frequent elements are counted with a matrix product, and rare ones by enumerating pairs.
    """
    elements = sets.flatten().dictionary_encode().indices.to_numpy()
    num_sets = len(sets)
    freqs = np.bincount(elements)
    order = np.argsort(elements, kind="stable")
    set_idx = np.repeat(np.arange(num_sets), sets.value_lengths().to_numpy())[order]
    elements = elements[order]
    is_frequent = freqs >= _COMMON_IN_TILE

    is_rare = ~is_frequent[elements]
    other_set_idx = set_idx[
        expand_ranges(
            lengths_to_offsets(freqs)[elements[is_rare]], freqs[elements[is_rare]]
        )
    ]
    pair_keys = (
        np.repeat(set_idx[is_rare], freqs[elements[is_rare]]) * num_sets + other_set_idx
    )
    sizes = np.bincount(pair_keys, minlength=num_sets * num_sets).reshape(
        num_sets, num_sets
    )

    set_idx, (chunk_idx, col_idx) = set_idx[~is_rare], np.divmod(
        (np.cumsum(is_frequent) - 1)[elements[~is_rare]], _MATRIX_COLUMNS
    )
    for start, end in iter_run_bounds(chunk_idx):
        incidence = np.zeros((num_sets, col_idx[end - 1] + 1), np.float32)
        incidence[set_idx[start:end], col_idx[start:end]] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes

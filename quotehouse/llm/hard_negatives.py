"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Embeddings are quantised to integers, so scores and ties are exact. Candidates are hash-partitioned
into shards of bounded size. Blocks of anchors search each shard's cover tree twice: first for
positives, then for negatives within the score window derived from each positive. Only each shard's
top-k rows per window are shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.batches import to_matrix, expand_ranges
from quotehouse.llm.cover_tree import CoverTree, RangeQueries
from quotehouse.llm.frames import get_shuffle_partitions
from quotehouse.llm.tiles import search_in_tiles
from quotehouse.operators.selection import first_per_key, top_per_key
from quotehouse.sources.scratch import materialize

_MAX_SCORE = 1 << 62
_ANCHOR_BATCH_SIZE = 1024
_RESULT_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, id long, score long"
)


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    shard_rows: int = 8192,
    block_anchors: int = 16384,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from rows of ``vec_id, embedding, label``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Each component x is quantised to ``floor(scale * x)``, and a score is the inner product with the
    anchor. Each row matching ``is_anchor`` is paired with the top ``num_positives`` other rows with the
    same integer label. Each pair gets the top ``num_negatives`` rows with a different label whose score
    is within ``window_percent`` of the positive's, inclusive. Fewer are returned if fewer exist, so a
    positive with a negative score produces no rows. Ties are broken by the smaller id.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if its
    norm is so large that a score could exceed 2**62. Only vectors of the same dimension are compared.
    Rows are deduplicated by id, keeping the one with the smallest label and vector.
    """
    if not 0 <= window_percent[0] <= window_percent[1] <= 199:
        raise ValueError(
            "The window runs upwards, between 0 and 199 percent of the positive's score"
        )
    points = materialize(
        first_per_key(
            _quantise_embeddings(df, is_anchor, scale),
            ["id"],
            "label, vector, is_anchor",
        )
    )
    # Safe to broadcast: n distinct dimensions require about n * n / 2 components in the input.
    shard_counts = points.groupBy("length").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    points = points.join(F.broadcast(materialize(shard_counts)), "length")
    shards = points.select(
        _shard_key(F.pmod(F.xxhash64("id"), "shards")), "id", "label", "vector"
    )

    def search_top_k(
        anchors: DataFrame, k: int, percent: tuple[int, int] | None
    ) -> DataFrame:
        replicated = anchors.repartition(get_shuffle_partitions(df), "id").withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        queries = replicated.select(
            _shard_key(F.col("number")), "id", "label", "vector", "positives"
        )
        hits = search_in_tiles(
            shards,
            queries,
            partial(_ShardSearcher, k=k, percent=percent),
            _RESULT_SCHEMA,
            block_anchors,
        )
        return top_per_key(
            hits, ["anchor_id", "positive_id"], "score desc, id", k, "rank"
        )

    anchors = points.where("is_anchor")
    entry = F.struct("id", "score")
    self_paired = anchors.withColumn("score", F.lit(0).cast("long")).withColumn(
        "positives", F.array(entry)
    )
    positives = (
        search_top_k(self_paired, num_positives, None)
        .groupBy("anchor_id")
        .agg(F.collect_list(entry).alias("positives"))
    )
    paired = materialize(
        anchors.join(positives.withColumnRenamed("anchor_id", "id"), "id")
    )
    triplets = search_top_k(paired, num_negatives, window_percent).withColumnsRenamed(
        {"id": "negative_id", "score": "negative_score"}
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_embeddings(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform(
            F.col("embedding").cast("array<double>"), lambda x: x * scale
        ).alias("vector"),
    )
    # Nulls propagate through this sum and NaN compares greater than any number, so the filter drops both.
    squared_norm_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid = scaled.dropna(subset=["id", "label"]).where(
        squared_norm_bound < float(_MAX_SCORE)
    )
    quantised = F.transform("vector", lambda x: F.floor(x))
    return valid.withColumns({"vector": quantised, "length": F.size("vector")})


def _shard_key(shard_index: Column) -> Column:
    """Pack the vector dimension and the shard index within that dimension into a single key."""
    return (F.shiftleft(F.col("length").cast("long"), 32) + shard_index).alias("shard")


class _ShardSearcher:
    """Search a shard for positives or, if ``percent`` is set, for negatives in each positive's score window."""

    def __init__(self, points: pa.RecordBatch, k: int, percent: tuple[int, int] | None):
        points = points.sort_by("id")
        self._tree = CoverTree(
            points["id"].to_numpy(),
            points["label"].to_numpy(),
            to_matrix(points["vector"]),
        )
        self._k, self._percent = k, percent

    def __call__(self, anchors: pa.RecordBatch) -> pa.RecordBatch:
        starts = range(0, len(anchors), _ANCHOR_BATCH_SIZE)
        return pa.concat_batches(
            [self._search(anchors.slice(start, _ANCHOR_BATCH_SIZE)) for start in starts]
        )

    def _search(self, anchors: pa.RecordBatch) -> pa.RecordBatch:
        ids = anchors["id"].to_numpy()
        counts = anchors["positives"].value_lengths().to_numpy()
        positive_ids, positive_scores = (
            field.to_numpy() for field in anchors["positives"].flatten().flatten()
        )
        # Anchors with fewer positives are padded with empty windows.
        width = counts.max()
        used_windows = expand_ranges(np.arange(len(ids)) * width, counts)
        low = np.full((len(ids), width), _MAX_SCORE)
        high = np.full((len(ids), width), -_MAX_SCORE)
        low.flat[used_windows], high.flat[used_windows] = self._edges(positive_scores)

        query_args = (
            ids,
            anchors["label"].to_numpy(),
            to_matrix(anchors["vector"]),
            low,
            high,
        )
        window, hit_ids, scores = self._tree.search(
            RangeQueries(*query_args, self._percent is None), self._k
        ).entries()
        positive_index = np.searchsorted(used_windows, window)
        columns = (
            ids[window // width],
            positive_ids[positive_index],
            positive_scores[positive_index],
            hit_ids,
            scores,
        )
        return pa.record_batch(
            list(columns),
            names=["anchor_id", "positive_id", "positive_score", "id", "score"],
        )

    def _edges(
        self, positive_scores: np.ndarray
    ) -> tuple[np.ndarray | int, np.ndarray | int]:
        if self._percent is None:
            return -_MAX_SCORE, _MAX_SCORE
        low, high = (
            percent * positive_scores.astype(object) for percent in self._percent
        )
        return (-(-low // 100)).astype(np.int64), (high // 100).astype(np.int64)

"""Approximate nearest neighbours by cosine, after SRS (Sun et al., 2014).

Unit vectors are projected onto a few Gaussian directions. The squared distance of two projections
is then their true squared distance times a chi-square variable. A query takes the points in the
order of their projected distance from a kd-tree, verifies each on the original vectors, and stops
once the chi-square test says that a point better than its k-th would have come up by now.

The top of the kd-tree is fitted on a sample and cuts the corpus into cells, and a task builds the
rest of the tree for one shard of a cell. A query searches its own cell first, and then only the
cells that lie within the radius that this leaves. Queries reach a shard in blocks of bounded size,
and those that open the same leaf are verified by one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    to_matrix,
    expand_ranges,
)
from quotehouse.llm.frames import PortableBroadcast
from quotehouse.llm.leaders import TopKTracker
from quotehouse.llm.tiles import search_in_tiles
from quotehouse.llm.words import mix64
from quotehouse.sources.scratch import materialize

_LEAF_ROWS = 256
_QUERY_BATCH_SIZE = 2048
_ROUTED_SCHEMA = "shard long, id long, vector array<double>, bound double"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value below which that share of a chi-square distribution lies, by bisection of its series."""

    def below(value: float) -> float:
        powers = (degrees / 2 + step for step in range(400))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


class KdTree:
    """Median splits along the widest axis until no leaf has more than ``leaf_rows`` points."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self._splits = []
        self.leaves = [np.arange(len(points))]
        # The region of each leaf; together they cover the whole space.
        self.low = np.full((1, points.shape[1]), -np.inf)
        self.high = np.full((1, points.shape[1]), np.inf)
        while max(map(len, self.leaves)) > max(leaf_rows, 3):
            self._split_leaves(points)

    def _split_leaves(self, points: np.ndarray) -> None:
        axes = np.array([np.ptp(points[rows], axis=0).argmax() for rows in self.leaves])
        ordered = [
            rows[np.argsort(points[rows, axis], kind="stable")]
            for rows, axis in zip(self.leaves, axes)
        ]
        medians = np.array(
            [points[rows[len(rows) // 2], axis] for rows, axis in zip(ordered, axes)]
        )
        self._splits.append((axes, medians))
        self.leaves = [
            half for rows in ordered for half in np.split(rows, [len(rows) // 2])
        ]
        self.low, self.high, left = (
            self.low.repeat(2, axis=0),
            self.high.repeat(2, axis=0),
            2 * np.arange(len(axes)),
        )
        self.high[left, axes] = self.low[left + 1, axes] = medians

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for axes, medians in self._splits:
            node = 2 * node + (
                points[np.arange(len(points)), axes[node]] >= medians[node]
            )
        return node

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """The squared distance from each point to each leaf's region."""
        gaps = np.zeros((len(points), len(self.leaves)))
        for low, high, values in zip(self.low.T, self.high.T, points.T[:, :, None]):
            gaps += np.maximum(np.maximum(low - values, values - high), 0) ** 2
        return gaps

    def nearest_first(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The rows of a leaf, the points whose turn it is to open it, and their gaps to it.

        Each point gets its nearest leaf in the first round, and then four times as many in each next.
        """
        gaps = self.gaps(points)
        rounds = np.ceil(np.log2(np.argsort(np.argsort(gaps, axis=1), axis=1) + 1) / 2)
        for turn in np.unique(rounds):
            for leaf, rows in enumerate(self.leaves):
                if len(opening := np.flatnonzero(rounds[:, leaf] == turn)):
                    yield rows, opening, gaps[opening, leaf]


@dataclass(frozen=True)
class _RandomProjector:
    """Gaussian directions for vectors of any length, and the chi-square ``quantile`` of the stopping test."""

    directions: int
    seed: int
    quantile: float

    def __call__(self, vectors: pa.ListArray) -> np.ndarray:
        lengths = vectors.value_lengths().to_numpy()
        projections = np.empty((len(vectors), self.directions))
        for length in np.unique(lengths):
            directions = np.random.default_rng(self.seed).standard_normal(
                (self.directions, length)
            )
            # Unlike a BLAS product, this gives a row the same bits in any batch.
            own = lengths == length
            projections[own] = np.einsum(
                "ij,kj->ik", _l2_normalise(to_matrix(vectors.filter(own))), directions
            )
        return projections

    def radius(self, score: np.ndarray) -> np.ndarray:
        """The squared projected distance past which a point as near as ``score`` is unlikely."""
        return self.quantile * (2 - 2 * score + 1e-9)


@dataclass(frozen=True)
class _ShardLayout:
    """How vectors are dealt to shards; cell c has those from ``shards[c]`` to ``shards[c + 1]``."""

    project: _RandomProjector
    cells: KdTree
    shards: np.ndarray

    def shard_of(self, ids: np.ndarray, projections: np.ndarray) -> np.ndarray:
        cell = self.cells.leaf_of(projections)
        draw = (mix64(ids.astype(np.uint64)) >> np.uint64(1)).view(np.int64)
        return self.shards[cell] + draw % np.diff(self.shards)[cell]


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    projections: int = 24,
    confidence: float = 0.98,
    shard_rows: int = 16384,
    block_queries: int = 16384,
    sample_rows: int = 32768,
    seed: int = 0,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``corpus`` found nearest to each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. ``score`` is the exact cosine in double precision, ties
    go to the smaller id, and a query never finds its own id. Each true neighbour is found with a
    probability of at least ``confidence``. The cells are fitted on at most ``sample_rows`` vectors;
    every row is indexed, and a task searches about ``shard_rows`` of them for about ``block_queries``.

    Rows take no part if their id is null, or their vector is null, zero, or holds a null or non-finite
    value. A query meets the vectors of its own length. Rows that repeat an id count once, at their best.
    """
    # Of equal vectors only the first k, and one in case it is the query, can be anyone's neighbour.
    copy = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    points = materialize(
        _filter_valid_vectors(corpus)
        .withColumn("copy", copy)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )
    total = points.count()
    if not total:
        return corpus.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    project = _RandomProjector(
        projections, seed, chi_square_quantile(confidence, projections)
    )
    layout = PortableBroadcast(
        corpus.sparkSession,
        _fit_shard_layout(points, total, project, shard_rows, sample_rows),
    )

    asked = _filter_valid_vectors(queries)
    route_home = partial(_route_to_primary_shard, layout=layout)
    indexed = points.mapInArrow(route_home, _ROUTED_SCHEMA).drop("bound")
    open_shard = partial(_ShardSearcher, project=project, k=k)
    at_home = asked.mapInArrow(route_home, _ROUTED_SCHEMA)
    first = materialize(
        search_in_tiles(indexed, at_home, open_shard, _RESULT_SCHEMA, block_queries)
    )
    kth = F.when(F.count("*") == k, F.min("score"))
    bounds = (
        _select_top_k(first, k)
        .groupBy(F.col("query_id").alias("id"))
        .agg(kth.alias("bound"))
    )
    elsewhere = asked.join(bounds, "id", "left").mapInArrow(
        partial(_route_to_candidate_shards, layout=layout), _ROUTED_SCHEMA
    )
    return _select_top_k(
        first.union(
            search_in_tiles(
                indexed, elsewhere, open_shard, _RESULT_SCHEMA, block_queries
            )
        ),
        k,
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # NaN compares as greater than infinity.
    finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return vectors.where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda value: value != 0)
    )


def _fit_shard_layout(
    points: DataFrame,
    total: int,
    project: _RandomProjector,
    shard_rows: int,
    sample_rows: int,
) -> _ShardLayout:
    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_list_array(
                project(batch["vector"]).ravel(),
                np.arange(len(batch) + 1) * project.directions,
            )
            yield pa.record_batch({"id": batch["id"], "vector": rows})

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"cell": cells.leaf_of(project(batch["vector"]))})
            for batch in batches
        )

    drawn = points.where(
        F.pmod(F.xxhash64("id"), F.lit(total)) < 2 * sample_rows
    ).mapInArrow(projected, points.schema)
    sample = to_matrix(
        drawn.orderBy(F.xxhash64("id"))
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    cells = KdTree(sample, max(len(sample) * shard_rows // total, 8))
    counted = points.mapInArrow(located, "cell long").groupBy("cell").count().toArrow()
    sizes = np.ones(len(cells.leaves), np.int64)
    sizes[counted["cell"].to_numpy()] = counted["count"].to_numpy()
    return _ShardLayout(project, cells, lengths_to_offsets(-(-sizes // shard_rows)))


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    distinct = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return distinct.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled by a power of two, which keeps their squares in range and changes no cosine."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_routed_batch(
    batch: pa.RecordBatch, shard: np.ndarray, bound: np.ndarray
) -> pa.RecordBatch:
    """Vectors of each length have shards of their own."""
    key = batch["vector"].value_lengths().to_numpy().astype(np.int64) << 32 | shard
    return pa.record_batch(
        {"shard": key, "id": batch["id"], "vector": batch["vector"], "bound": bound}
    )


def _route_to_primary_shard(
    batches: Iterator[pa.RecordBatch], layout: PortableBroadcast[_ShardLayout]
) -> Iterator[pa.RecordBatch]:
    plan = layout.load()
    for batch in batches:
        shard = plan.shard_of(batch["id"].to_numpy(), plan.project(batch["vector"]))
        yield _build_routed_batch(batch, shard, np.full(len(batch), -np.inf))


def _route_to_candidate_shards(
    batches: Iterator[pa.RecordBatch], layout: PortableBroadcast[_ShardLayout]
) -> Iterator[pa.RecordBatch]:
    plan = layout.load()
    step = max(65536 // int(plan.shards[-1]), 1)
    for batch in (
        whole.slice(first, step)
        for whole in batches
        for first in range(0, len(whole), step)
    ):
        projections = plan.project(batch["vector"])
        bounds = batch["bound"].fill_null(-np.inf).to_numpy()
        row, cell = np.nonzero(
            plan.cells.gaps(projections) <= plan.project.radius(bounds)[:, None]
        )
        row = np.repeat(row, np.diff(plan.shards)[cell])
        shard = expand_ranges(plan.shards[cell], np.diff(plan.shards)[cell])
        onward = shard != plan.shard_of(batch["id"].to_numpy(), projections)[row]
        yield _build_routed_batch(
            batch.take(row[onward]), shard[onward], bounds[row[onward]]
        )


class _ShardSearcher:
    def __init__(self, rows: pa.RecordBatch, project: _RandomProjector, k: int):
        rows = rows.sort_by("id")
        self._project = project
        self._k = k
        self._ids = rows["id"].to_numpy()
        self._vectors = _rescale_vectors(to_matrix(rows["vector"]))
        self._projections = project(rows["vector"])
        self._norms, self._tree = np.linalg.norm(self._vectors, axis=1), KdTree(
            self._projections, _LEAF_ROWS
        )

    def __call__(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        starts = range(0, len(queries), _QUERY_BATCH_SIZE)
        return pa.concat_batches(
            [self._search(queries.slice(start, _QUERY_BATCH_SIZE)) for start in starts]
        )

    def _search(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """The best rows, none of them below the query's ``bound``, which rises to the k-th score so far."""
        ids = queries["id"].to_numpy()
        vectors = _rescale_vectors(to_matrix(queries["vector"]))
        norms = np.linalg.norm(vectors, axis=1)
        projections = self._project(queries["vector"])
        found = TopKTracker(queries["bound"].to_numpy(), self._k)
        for rows, asking, gaps in self._tree.nearest_first(projections):
            asking = asking[gaps <= self._project.radius(found.floors[asking])]
            floors = found.floors[asking, None]
            own = projections[asking]
            theirs = self._projections[rows]
            distances = (
                (own**2).sum(axis=1)[:, None]
                + (theirs**2).sum(axis=1)
                - 2 * own @ theirs.T
            )
            near = (distances <= self._project.radius(floors)) & (
                ids[asking, None] != self._ids[rows]
            )
            cosines = (vectors[asking] / norms[asking, None]) @ (
                self._vectors[rows] / self._norms[rows, None]
            ).T
            query, row = np.nonzero(near & (cosines >= floors - 1e-9))
            # The few that may enter are scored one by one, so that equal vectors tie to the last bit.
            query, row = asking[query], rows[row]
            scores = np.einsum("ij,ij->i", vectors[query], self._vectors[row]) / (
                norms[query] * self._norms[row]
            )
            found.offer(query, self._ids[row], scores)
        query, vec_id, score = found.entries()
        return pa.record_batch(
            {"query_id": ids[query], "vec_id": vec_id, "score": score}
        )

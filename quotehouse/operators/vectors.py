"""Distributed linear algebra on a large number of series with at most one value per day.

The inputs are long-format tables of ``id, day, value``. The number of days is small, so a
series fits in one row and a days-by-days matrix fits in memory. Spark partitions the series
and NumPy does the matrix multiplication within each partition.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.operators.selection import top_per_key
from quotehouse.sources.scratch import ScratchDir

# Pickle this module by value with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_PAIR_ORDER = ("similarity desc", "neighbor_id")
_TRAINING_PASSES = 2
_TRIAL_QUERIES = 256
_TRIAL_DEPTH = 64


def compute_gram_matrix(series: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the days that have a value, as days since the Unix epoch, and the days-by-days Gram matrix."""

    def compute_partial_gram(batches: Batches) -> Batches:
        for batch in batches:
            days = np.unique(batch["days"].flatten())
            matrix = _to_dense_matrix(batch, days)
            row_idx, col_idx = np.triu_indices(len(days))
            dot_products = (matrix.T @ matrix)[row_idx, col_idx]
            yield pa.record_batch(
                {
                    "first": days[row_idx],
                    "second": days[col_idx],
                    "product": dot_products,
                }
            )

    partial_products = _to_sparse_rows(series).mapInArrow(
        compute_partial_gram, "first int, second int, product double"
    )
    entries = (
        partial_products.groupBy("first", "second")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    days = np.unique(entries["first"].to_numpy())
    row_idx, col_idx = (
        np.searchsorted(days, entries[name].to_numpy()) for name in ("first", "second")
    )
    gram = np.zeros((len(days), len(days)))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = entries["product"].to_numpy()
    return days, gram


def build_unit_vectors(series: DataFrame, min_values: int = 1) -> DataFrame:
    """Return ``id, vector`` with each series L2-normalised and missing days filled with 0.

    Series that are all zeros or have fewer than ``min_values`` values are dropped.
    """
    days = np.sort(series.select(F.unix_date("day")).distinct().toArrow()[0].to_numpy())

    def normalise(batches: Batches) -> Batches:
        for batch in batches:
            matrix = _to_dense_matrix(batch, days)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            yield pa.record_batch(
                {"id": batch["id"], "vector": _matrix_to_list_array(matrix)}
            )

    sparse_rows = _to_sparse_rows(series).where(
        (F.size("days") >= min_values) & F.exists("values", lambda v: v != 0)
    )
    return sparse_rows.mapInArrow(normalise, "id string, vector array<double>")


@dataclass(frozen=True)
class NeighbourSearch:
    """Approximate ``k``-nearest-neighbour search over unit vectors, using an inverted file (IVF) index.

    Vectors are clustered into cells by spherical k-means, and each is compared with the members of
    its nearest cells. The number of cells to probe is calibrated by an exact search on a sample: a
    fraction ``target`` of the results must be within ``tolerance`` of the true ``k``-th best similarity.
    Large cells are split into blocks, all of which are searched.

    The index has ``cells_per_root * sqrt(n)`` cells for ``n`` vectors, which balances the cost of
    finding cells against the cost of searching them. The centroids are the only vectors broadcast:
    146 MB for ten billion one-year series.
    """

    k: int = 5
    tolerance: float = 0.05
    target: float = 0.92
    cells_per_root: float = 1.0
    block_size: int = 2048

    def run(self, vectors: DataFrame) -> DataFrame:
        """Return ``id, place, neighbor_id, similarity``, where ``similarity`` is the exact cosine similarity."""
        pairs = self._compare(*self.blocks(vectors))
        return top_per_key(pairs, ["id"], _PAIR_ORDER, self.k).select(
            "id", "place", "neighbor_id", "similarity"
        )

    def blocks(self, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the queries and cell members, to be cogrouped on ``cell, query_block, member_block``."""
        scratch = ScratchDir(vectors.sparkSession)
        queries = scratch.keep(vectors)
        size = queries.count()
        if size < 2:
            empty_df = queries.limit(0).withColumn("cell", F.lit(0))
            return self._in_blocks(empty_df, empty_df)
        centroids = self._centres(queries, size)
        # Ties are broken by id, so among identical vectors only the k + 1 lowest ids can be neighbours.
        members = top_per_key(queries, ["vector"], "id", self.k + 1).drop("place")
        indexed_members = scratch.keep(_with_nearest_cells(members, centroids, 1))
        num_probes = self._probes_needed(queries, size, indexed_members, centroids)
        return self._in_blocks(
            scratch.keep(_with_nearest_cells(queries, centroids, num_probes)),
            indexed_members,
        )

    def _centres(self, vectors: DataFrame, size: int) -> np.ndarray:
        """Train centroids with spherical k-means over all vectors, initialised from a hash-based sample."""
        num_cells = max(math.ceil(self.cells_per_root * math.sqrt(size)), 1)
        centroids = _vectors_to_matrix(
            _sample_vectors(vectors, size, num_cells, seed=1)
        ).astype(np.float32)
        for _ in range(_TRAINING_PASSES):
            totals = _sums_by_cell(vectors, centroids).toArrow()
            sums = np.zeros(centroids.shape)
            sums[totals["cell"].to_numpy(), totals["day"].to_numpy()] = totals[
                "total"
            ].to_numpy()
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
        return centroids

    def _probes_needed(
        self,
        queries: DataFrame,
        size: int,
        indexed_members: DataFrame,
        centroids: np.ndarray,
    ) -> int:
        sample_queries = _sample_vectors(queries, size, _TRIAL_QUERIES, seed=2)

        def search_exact(batches: Batches) -> Batches:
            for batch in batches:
                query_idx, member_idx, similarity = _top_k_neighbors(
                    sample_queries, pa.table(batch), _TRIAL_DEPTH
                )
                yield pa.record_batch(
                    {
                        "asker": query_idx,
                        "cell": batch["cell"].take(member_idx),
                        "similarity": similarity,
                    }
                )

        pairs = indexed_members.mapInArrow(
            search_exact, "asker long, cell int, similarity double"
        )
        ground_truth = (
            top_per_key(pairs, ["asker"], "similarity desc", _TRIAL_DEPTH)
            .toArrow()
            .to_pandas()
        )
        thresholds = (
            ground_truth[ground_truth["place"] <= self.k]
            .groupby("asker")["similarity"]
            .min()
            - self.tolerance
        )
        matches = ground_truth[
            ground_truth["similarity"] >= ground_truth["asker"].map(thresholds)
        ]
        probe_ranks = (
            np.argsort(
                _nearest_centroids(
                    _vectors_to_matrix(sample_queries), centroids, len(centroids)
                ),
                axis=1,
            )
            + 1
        )
        matches_by_probe = matches.assign(
            probe=probe_ranks[matches["asker"], matches["cell"]]
        ).sort_values("probe")
        probes_for_recall = np.quantile(
            matches_by_probe.groupby("asker").head(self.k)["probe"],
            self.target,
            method="higher",
        )

        # Probe enough cells that even the smallest ones together hold k vectors besides the query.
        cell_sizes = np.zeros(len(centroids), dtype=np.int64)
        cell_counts = indexed_members.groupBy("cell").count().toArrow()
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        min_probes = np.searchsorted(np.cumsum(np.sort(cell_sizes)), self.k + 1) + 1
        return min(len(centroids), max(int(probes_for_recall), int(min_probes)))

    def _in_blocks(
        self, queries: DataFrame, members: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split each cell's queries and members into blocks, replicating rows to cover every block pair."""

        def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                F.ceil(F.count("*") / self.block_size).alias(output_col)
            )

        # One row per cell, so this is small enough to broadcast.
        block_counts = F.broadcast(
            count_blocks(queries, "query_blocks").join(
                count_blocks(members, "member_blocks"), "cell"
            )
        )

        def assign_blocks(
            df: DataFrame, hashed_col: str, replicated_col: str
        ) -> DataFrame:
            return df.join(block_counts, "cell").select(
                "id",
                "vector",
                "cell",
                F.pmod(F.xxhash64("id"), F.col(f"{hashed_col}s")).alias(hashed_col),
                F.explode(F.sequence(F.lit(0), F.col(f"{replicated_col}s") - 1)).alias(
                    replicated_col
                ),
            )

        return assign_blocks(queries, "query_block", "member_block"), assign_blocks(
            members, "member_block", "query_block"
        )

    def _compare(self, queries: DataFrame, members: DataFrame) -> DataFrame:
        k = self.k

        def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            candidate_table = candidate_table.sort_by("id")
            query_idx, candidate_idx, similarity = _top_k_neighbors(
                query_table, candidate_table, k
            )
            return pa.table(
                {
                    "id": query_table["id"].take(query_idx),
                    "neighbor_id": candidate_table["id"].take(candidate_idx),
                    "similarity": similarity,
                }
            )

        block_keys = ("cell", "query_block", "member_block")
        # Blocks are small but CPU-heavy, so fix the partition count to stop AQE from coalescing them by size.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        query_df, candidate_df = (
            df.select(
                *(F.col(name).alias(name) for name in (*block_keys, "id", "vector"))
            ).repartition(num_partitions, *block_keys)
            for df in (queries, members)
        )
        cogrouped = query_df.groupBy(*block_keys).cogroup(
            candidate_df.groupBy(*block_keys)
        )
        return cogrouped.applyInArrow(
            search_block, "id string, neighbor_id string, similarity double"
        )


def _to_sparse_rows(series: DataFrame) -> DataFrame:
    points = F.collect_list(F.struct(F.unix_date("day").alias("day"), "value"))
    return series.groupBy("id").agg(
        points["day"].alias("days"), points["value"].alias("values")
    )


def _sample_vectors(
    vectors: DataFrame, size: int, sample_size: int, seed: int
) -> pa.Table:
    """Sample up to ``sample_size`` vectors deterministically, regardless of partitioning."""
    hash_bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(size))
    oversampled_df = vectors.withColumn("draw", hash_bucket).where(
        F.col("draw") < 2 * sample_size + 64
    )
    return oversampled_df.orderBy("draw", "id").limit(sample_size).toArrow()


def _sums_by_cell(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Sum the vectors nearest to each centroid as ``cell, day, total``, pre-aggregating within each partition."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(broadcast_centroids.value.shape)
        for batch in batches:
            np.add.at(
                sums,
                _nearest_centroids(
                    _vectors_to_matrix(batch), broadcast_centroids.value, 1
                )[:, 0],
                _vectors_to_matrix(batch),
            )
        cell, day = np.nonzero(sums)
        yield pa.record_batch({"cell": cell, "day": day, "total": sums[cell, day]})

    partial_sums = vectors.mapInArrow(
        sum_partition, "cell long, day long, total double"
    )
    return partial_sums.groupBy("cell", "day").agg(F.sum("total").alias("total"))


def _with_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, num_nearest: int
) -> DataFrame:
    """Return one row for each of a vector's ``num_nearest`` nearest cells."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            cells = _nearest_centroids(
                _vectors_to_matrix(batch), broadcast_centroids.value, num_nearest
            ).astype(np.int32)
            yield batch.append_column("cells", _matrix_to_list_array(cells))

    assigned_df = vectors.mapInArrow(
        assign_cells, "id string, vector array<double>, cells array<int>"
    )
    return assigned_df.select("id", "vector", F.explode("cells").alias("cell"))


def _nearest_centroids(
    matrix: np.ndarray, centroids: np.ndarray, num_nearest: int
) -> np.ndarray:
    def search_chunk(chunk: np.ndarray) -> np.ndarray:
        similarities = chunk.astype(np.float32) @ centroids.T
        return (
            similarities.argmax(axis=1)[:, None]
            if num_nearest == 1
            else np.argsort(-similarities, axis=1)[:, :num_nearest]
        )

    return np.concatenate(
        [
            search_chunk(matrix[start : start + 1024])
            for start in range(0, len(matrix), 1024)
        ]
    )


def _top_k_neighbors(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and cosine similarities for each query's top ``k`` candidates.

    Self-matches are excluded, and ties go to the earlier candidate.
    """
    if not queries.num_rows or not candidates.num_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    # Round off floating-point error so that equal vectors tie regardless of their position in the matrix.
    cosines = (_vectors_to_matrix(queries) @ _vectors_to_matrix(candidates).T).round(12)
    row_idx = np.arange(queries.num_rows)
    self_idx = (
        pc.index_in(queries["id"], candidates["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    cosines[row_idx[self_idx >= 0], self_idx[self_idx >= 0]] = -np.inf
    matches = []
    for _ in range(min(k, candidates.num_rows)):
        best_idx = cosines.argmax(axis=1)
        matches.append((row_idx, best_idx, cosines[row_idx, best_idx]))
        cosines[row_idx, best_idx] = -np.inf
    query_idx, candidate_idx, similarity = map(np.concatenate, zip(*matches))
    is_valid = np.isfinite(similarity)
    return query_idx[is_valid], candidate_idx[is_valid], similarity[is_valid]


def _to_dense_matrix(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    matrix = np.zeros((batch.num_rows, len(days)))
    row_idx = pc.list_parent_indices(batch["days"]).to_numpy()
    matrix[row_idx, np.searchsorted(days, batch["days"].flatten())] = batch[
        "values"
    ].flatten()
    return matrix


def _vectors_to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotehouse.llm.neighbours import KdTree, chi_square_quantile, nearest_neighbours
from tests.support import make_df, rows_of

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
]


def test_recall_against_brute_force_with_many_shards_and_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 32))[rng.integers(20, size=3000)] + rng.normal(
        size=(3000, 32)
    )
    vectors[2000:] = vectors[2000]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    corpus_df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)

    size_options = {"shard_rows": 200, "block_queries": 60, "sample_rows": 64}
    result = nearest_neighbours(
        corpus_df, corpus_df.where("vec_id % 25 = 0"), **size_options
    ).toPandas()
    result = result.sort_values(["query_id", "rank"])
    hits = 0
    assert list(result["rank"]) == [1, 2, 3, 4, 5] * 120
    for query_id, neighbours in result.groupby("query_id"):
        cosines = np.where(
            np.arange(3000) == query_id,
            -2,
            (unit_vectors * unit_vectors[query_id]).sum(axis=1),
        )
        np.testing.assert_allclose(
            neighbours["score"], cosines[neighbours["vec_id"]], atol=1e-12
        )
        hits += len(
            set(neighbours["vec_id"]) & set(np.argsort(-cosines, kind="stable")[:5])
        )
    assert hits / len(result) >= 0.95
    assert list(result["vec_id"][result["query_id"] == 2500]) == [
        2000,
        2001,
        2002,
        2003,
        2004,
    ]


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1e-200]),
        (2, [0.0, 1e-200]),
        (3, [0.0, -1e200]),
        (4, [-2.0, 0.0]),
    ]
    higher_dim_rows = [
        (20, [1.0, 0.0, 0.0]),
        (21, [0.0, 0.0, 1.0]),
        (22, [3.0, 4.0, 0.0]),
        (30, [1.0] * 4),
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 0.0]),
        *enumerate(INVALID_EMBEDDINGS, 10),
        *higher_dim_rows,
    ]
    corpus_df = make_df(spark, rows, SCHEMA).withColumn("id", F.lit("extra"))
    result_df = nearest_neighbours(
        corpus_df, corpus_df.where("vec_id IN (1, 30) OR vec_id BETWEEN 10 AND 20")
    )
    assert rows_of(result_df) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, -1.0),
        (20, 1, 22, 0.6),
        (20, 2, 21, 0.0),
    ]


def test_kd_tree_visits_all_points_nearest_leaves_first():
    points = np.random.default_rng(2).normal(size=(512, 3))
    queries = np.array([[0.2] * 3, [-1.0, 2.0, 0.0]])
    steps = list(KdTree(points, 8).nearest_first(queries))
    for query_index, query in enumerate(queries):
        leaves, lower_bounds = zip(
            *(
                (rows, bound)
                for rows, query_indices, bounds in steps
                for bound in bounds[query_indices == query_index]
            )
        )
        assert sorted(np.concatenate(leaves)) == list(range(512))
        assert all(
            max(lower_bounds[:num_visited]) <= min(lower_bounds[num_visited:])
            for num_visited in (1, 4, 16)
        )
        assert all(
            (((points[rows] - query) ** 2).sum(axis=1) >= bound).all()
            for rows, bound in zip(leaves, lower_bounds)
        )


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.99, 12),
        chi_square_quantile(0.95, 1),
    ] == pytest.approx([26.217, 3.841], abs=1e-3)

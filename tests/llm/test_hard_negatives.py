from __future__ import annotations

import math
from itertools import combinations
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotehouse.llm.cover_tree import BASE, CoverTree, RangeQueries
from quotehouse.llm.hard_negatives import mine_hard_negatives
from tests.support import make_df, rows_of

SCHEMA = "vec_id long, embedding array<double>, label int"
CONFLICTING_COLUMNS = ("id", "vector", "score", "shard", "length", "positives", "rank")


def mine_negatives_brute_force(rows: list[tuple], anchor_step: int) -> list[tuple]:
    points = [
        (vec_id, [math.floor(256 * value) for value in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        point for point in points if point[0] % anchor_step == 0
    ):
        ranked = sorted(
            (-sum(map(mul, anchor_vector, x)), vec_id, label)
            for vec_id, x, label in points
            if len(x) == len(anchor_vector)
        )
        for negated_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 80 * -negated_score <= 100 * -row[0] <= 100 * -negated_score
            ][:5]
            triplets += [
                (anchor_id, positive_id, rank, row[1], -negated_score, -row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def make_clustered_vectors(count: int, dim: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(30, dim)) * rng.uniform(0.2, 2, (30, 1))
    return centres[rng.integers(30, size=count)] + noise * rng.normal(size=(count, dim))


def test_matches_brute_force_across_tiles_with_skewed_vectors_and_labels(spark):
    vectors = make_clustered_vectors(1500, 8, 0.3)
    vectors[1000:] = vectors[1000]
    rows = [
        (n - 700, vector, min(n * 7 % 9, 5))
        for n, vector in enumerate(vectors.tolist())
    ]
    result_df = mine_hard_negatives(
        make_df(spark, rows, SCHEMA),
        F.col("vec_id") % 20 == 0,
        shard_rows=600,
        block_anchors=30,
    )
    assert rows_of(result_df) == mine_negatives_brute_force(rows, 20)


def test_handles_invalid_rows_window_bounds_and_mixed_dimensions(spark):
    # Scores of 100 and 80 are on the window bounds; 101 and 79 are just outside.
    valid_rows = [(0, [1 / 256], 1), (1, [100 / 256], 1), (2, [-1.0], 1), (3, [0.0], 1)]
    valid_rows += [
        (n, [score / 256], 2)
        for n, score in enumerate([101, 100, 80, 80, 79, 0, -210, -256], 11)
    ]
    valid_rows += [
        (20, [0.0, 0.0], 1),
        (21, [5.0, 5.0], 1),
        (22, [-3.0, 1.0], 2),
        (30, [], 1),
        (31, [], 1),
        (32, [], 2),
    ]
    valid_rows += [
        (40, [4e6 + 0.1] * 3, 1),
        (41, [4e6 + 0.3] * 3, 1),
        (42, [4e6 + 0.2] * 3, 2),
        (50, [1.0] * 4, 1),
    ]
    invalid_rows = [
        (60, None, 1),
        (61, [None], 1),
        (62, [math.nan], 2),
        (63, [math.inf], 1),
        (64, [0.35], None),
    ]
    invalid_rows += [
        (None, [0.35], 2),
        (65, [1e300], 1),
        (12, [0.35], 3),
        valid_rows[1],
    ]
    embeddings_df = make_df(spark, valid_rows + invalid_rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    expected = mine_negatives_brute_force(valid_rows, 10)
    assert [row[3] for row in expected] == [12, 13, 14, 16, 22, 32, 42]
    assert (
        rows_of(mine_hard_negatives(embeddings_df, F.col("vec_id") % 10 == 0))
        == expected
    )


def test_rejects_reversed_window_bounds(spark):
    with pytest.raises(ValueError, match="upwards"):
        mine_hard_negatives(
            make_df(spark, [], SCHEMA), F.lit(True), window_percent=(100, 80)
        )


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    vectors = np.floor(256 * make_clustered_vectors(900, 5, 0.2)).astype(np.int64)
    tree = CoverTree(np.arange(900), np.zeros(900), vectors, leaf_rows=4)
    squared_norms = (vectors**2).sum(axis=1)
    augmented = np.column_stack(
        [vectors, np.sqrt(squared_norms.max() - squared_norms)]
    ) / math.sqrt(squared_norms.max())
    for node in tree.nodes:
        assert (
            np.linalg.norm(augmented[node.rows] - augmented[node.centre], axis=1).max()
            <= node.radius + 1e-7
        )
        if node.children:
            children, level = (
                tree.nodes[node.children],
                math.ceil(math.log(node.radius, BASE)) - 1,
            )
            assert (
                children[0].centre == node.centre
                and max(child.radius for child in children) <= BASE**level
            )
            assert sorted(np.concatenate([child.rows for child in children])) == sorted(
                node.rows
            )
            centres = [augmented[child.centre] for child in children]
            assert all(
                math.dist(*pair) > BASE**level for pair in combinations(centres, 2)
            )


def test_search_prunes_nodes_outside_score_window():
    ids = np.arange(4000)
    vectors = np.floor(256 * make_clustered_vectors(4000, 16, 0.02)).astype(np.int64)
    scores = vectors[:50] @ vectors.T
    high = np.sort(scores, axis=1)[:, 2000:2001]
    tree = CoverTree(ids, ids, vectors, leaf_rows=16)
    window_ids, result_ids, _ = tree.search(
        RangeQueries(ids[:50], ids[:50], vectors[:50], high - 10**7, high, False), 5
    ).entries()
    for query in range(50):
        order = np.argsort(-scores[query], kind="stable")
        assert list(result_ids[window_ids == query]) == list(
            order[(scores[query, order] <= high[query]) & (order != query)][:5]
        )
    assert tree.verified < scores.size / 3


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 4), st.sampled_from([0, 1000, 10**9]), st.booleans(), st.data())
def test_search_returns_top_k_for_any_window(dim, offset, same_label, data):
    """Small deltas on a large offset produce ties, duplicates, and angles near the limit of double precision."""
    deltas = data.draw(
        st.lists(
            st.lists(st.integers(-4, 4), min_size=dim, max_size=dim),
            min_size=1,
            max_size=40,
        )
    )
    vectors = np.array(deltas) + offset
    ids = np.arange(len(deltas))
    labels, scores = ids % 3, vectors @ vectors.T
    bounds = np.sort(
        scores[
            :,
            data.draw(st.lists(st.sampled_from(ids.tolist()), min_size=4, max_size=4)),
        ],
        axis=1,
    )
    low, high = bounds[:, :2].copy(), bounds[:, 2:]

    tree = CoverTree(ids, labels, vectors, leaf_rows=2)
    window_ids, result_ids, _ = tree.search(
        RangeQueries(ids, labels, vectors, low, high, same_label), 3
    ).entries()
    for window_id, (query, window) in enumerate(np.ndindex(low.shape)):
        is_eligible = ((labels == labels[query]) == same_label) & (ids != query)
        candidates = ids[
            is_eligible
            & (low[query, window] <= scores[query])
            & (scores[query] <= high[query, window])
        ]
        assert (
            list(result_ids[window_ids == window_id])
            == sorted(candidates, key=lambda row: -scores[query, row])[:3]
        )

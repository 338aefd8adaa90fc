from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from quotehouse.operators.vectors import (
    NeighbourSearch,
    compute_gram_matrix,
    build_unit_vectors,
)
from tests.support import make_df, rows_of

FIRST_DAY = date(2025, 1, 1)


def make_series_df(spark, matrix):
    entries = [
        (f"{row:04d}", FIRST_DAY + timedelta(int(day)), matrix[row, day])
        for row, day in np.argwhere(matrix)
    ]
    return make_df(spark, entries, "id string, day date, value double")


@pytest.fixture(scope="module")
def matrix():
    """Return noisy samples of a few base patterns, including exact duplicates and missing days."""
    rng = np.random.default_rng(6)
    values = rng.normal(size=(12, 20))[rng.integers(12, size=600)] + 0.7 * rng.normal(
        size=(600, 20)
    )
    values[rng.random(values.shape) < 0.1] = 0
    values[400:] = values[0]
    return values


def test_gram_matrix(spark, matrix):
    days, gram = compute_gram_matrix(make_series_df(spark, matrix))
    assert len(days) == matrix.shape[1]
    np.testing.assert_allclose(gram, matrix.T @ matrix)


@pytest.mark.parametrize(
    ("search", "tolerance", "least_share"),
    [
        (NeighbourSearch(cells_per_root=0), 1e-9, 1.0),
        (NeighbourSearch(block_size=40), 0.05, 0.85),
    ],
    ids=["one cell", "many cells"],
)
def test_neighbour_search_against_brute_force(
    spark, matrix, search, tolerance, least_share
):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    fifth_best = np.sort(similarities, axis=1)[:, -5]

    result_pdf = (
        search.run(build_unit_vectors(make_series_df(spark, matrix)))
        .toPandas()
        .sort_values(["id", "place"])
    )
    query_ids = result_pdf["id"].astype(int)
    neighbour_ids = result_pdf["neighbor_id"].astype(int)
    assert list(result_pdf["place"]) == [1, 2, 3, 4, 5] * len(matrix)
    assert not result_pdf.duplicated(["id", "neighbor_id"]).any()
    assert (result_pdf.groupby("id")["similarity"].diff().dropna() <= 0).all()
    np.testing.assert_allclose(
        result_pdf["similarity"], similarities[query_ids, neighbour_ids], atol=1e-9
    )
    assert (
        result_pdf["similarity"] >= fifth_best[query_ids] - tolerance
    ).mean() >= least_share
    assert list(neighbour_ids[query_ids == 599]) == [0, 400, 401, 402, 403]


def test_handles_fewer_neighbours_than_requested(spark):
    result_df = NeighbourSearch().run(
        build_unit_vectors(make_series_df(spark, np.array([[1.0, 0.0], [0.0, 2.0]])))
    )
    assert rows_of(result_df) == [("0000", 1, "0001", 0.0), ("0001", 1, "0000", 0.0)]


def test_candidate_pairs_grow_subquadratically(spark):
    def count_candidate_pairs(num_series: int) -> int:
        rng = np.random.default_rng(7)
        values = rng.normal(size=(200, 8))[
            rng.integers(200, size=num_series)
        ] + 0.3 * rng.normal(size=(num_series, 8))
        queries_df, members_df = NeighbourSearch().blocks(
            build_unit_vectors(make_series_df(spark, values))
        )
        return queries_df.join(
            members_df, ["cell", "query_block", "member_block"]
        ).count()

    assert count_candidate_pairs(4000) < 3 * count_candidate_pairs(2000)

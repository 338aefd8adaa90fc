from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotehouse.llm import near_duplicates
from quotehouse.llm.near_duplicates import (
    MinMaxHasher,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import rows_of


def cluster_brute_force(rows: list[tuple], size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text and text.encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and roots[a] != roots[b]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            merged_roots = roots[a], roots[b]
            roots = {
                doc_id: min(merged_roots) if root in merged_roots else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "block_shingles", [200_000, 2_000], ids=["one block", "many blocks"]
)
def test_clusters_match_brute_force(spark, block_shingles):
    rng = random.Random(1)
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two  WORDS",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 900, rng),
    ]
    # Pairs exactly at and just below the Jaccard threshold, variants on both sides of it, and a transitive chain.
    texts += ["a b c d e f", "a b c d e", "g h i j k", "g h i j"]
    texts += [
        apply_random_edits(generate_text(2, 100), rng.randint(2, 6), rng)
        for _ in range(150)
    ]
    texts.append(generate_text(3, 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 4, rng))
    texts += [generate_text(4, 40)] * 30 + [
        generate_text(seed, 50) for seed in range(10, 30)
    ]
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    rows.append(rows[40])

    clusters_df = cluster_near_duplicates(
        documents(spark, [*rows, (None, "one")]), 2, block_shingles=block_shingles
    )
    assert rows_of(clusters_df) == cluster_brute_force(rows, 2)


def test_pages_sharing_a_template_skip_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(2)
    original_compare = near_duplicates._links_across_classes
    compared_counts = []
    texts = [apply_random_edits(generate_text(5, 300), 12, rng) for _ in range(600)]
    rows = list(
        enumerate([*texts, *(apply_random_edits(text, 2, rng) for text in texts[-5:])])
    )
    monkeypatch.setattr(
        near_duplicates,
        "_links_across_classes",
        lambda cells_df, *args: compared_counts.append(
            cells_df.select("doc_id").distinct().count()
        )
        or original_compare(cells_df, *args),
    )
    clusters_df = cluster_near_duplicates(documents(spark, rows), block_shingles=200)
    assert (
        rows_of(clusters_df) == cluster_brute_force(rows, 5)
        and compared_counts[0] <= 10
    )


def test_intersection_sizes_with_rare_and_common_elements(monkeypatch):
    rng = random.Random(3)
    sets = [
        {int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 400))}
        for _ in range(60)
    ]
    monkeypatch.setattr(near_duplicates, "_MATRIX_COLUMNS", 7)
    actual = near_duplicates.intersection_sizes(pa.array(list(map(list, sets))))
    assert actual.tolist() == [[len(left & right) for right in sets] for left in sets]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(1, 200)
    docs_df = documents(
        spark,
        [
            (2, text),
            (2, text),
            (5, f"{text} more"),
            (7, None),
            (8, ""),
            (9, generate_text(2, 200)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df.select("doc_id", "kept")) == [
        (doc_id, "extra") for doc_id in (2, 7, 8, 9)
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    values = np.random.default_rng(0).integers(1 << 63, size=1000, dtype=np.uint64)
    signature_a, signature_b = MinMaxHasher(bands=1000, rows=8).signatures(
        np.concatenate([values[:800], values[200:]]), np.array([0, 800])
    )
    np.testing.assert_allclose(
        (signature_a == signature_b).reshape(2, -1).mean(axis=1), 0.6, atol=0.03
    )

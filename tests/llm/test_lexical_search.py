from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotehouse.llm import k2_treap
from quotehouse.llm.k2_treap import K2Treap, PackedInts
from quotehouse.llm.lexical_search import build_index, search
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, rows_of

DOCS = [(n, f"the {generate_text(n, 5 + 7 * n % 90)}") for n in range(150)]
DOCS += [(n, "The same, same text") for n in range(299, 219, -1)]
DOCS += [
    *enumerate(EDGE_CASE_TEXTS, 400),
    (500, generate_text(1, 30_000)),
    (501, "É é ONE_two"),
    DOCS[3],
]
ITEMS = [(n, generate_text(n, 12)) for n in range(12)]
ITEMS += [
    *enumerate(EDGE_CASE_TEXTS, 20),
    (30, "same SAME the"),
    (31, "É"),
    (32, "unknown"),
    (33, generate_text(1, 3000)),
]
ITEMS += [(0, "two"), ITEMS[1]]


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def rank_brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_terms)
    doc_frequency = Counter(term for _, tf in doc_terms for term in tf)
    query_terms, rows = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def bm25_score(tf: Counter, terms: set[bytes]) -> int:
        length_norm = 10 + 90 * tf.total() * len(doc_terms) // total_terms
        idf_ratio = {
            term: (2 * len(doc_terms) + 2) / (2 * doc_frequency[term] + 1)
            for term in terms
        }
        idf = {term: math.floor(1000 * math.log(idf_ratio[term])) for term in terms}
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term, weight in idf.items()
        )

    for item_id, terms in query_terms.items():
        top_docs = sorted(
            (-bm25_score(tf, terms & tf.keys()), doc_id) for doc_id, tf in doc_terms
        )[:10]
        rows += [
            (item_id, rank, doc_id, -negated_score)
            for rank, (negated_score, doc_id) in enumerate(top_docs, 1)
            if negated_score
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    ("shard_bytes", "block"),
    [(16 << 20, 2048), (20_000, 8)],
    ids=["few tiles", "many tiles"],
)
def test_search_matches_brute_force(spark, shard_bytes, block):
    index = build_index(
        documents(spark, [*DOCS, (None, "same")]), shard_bytes=shard_bytes
    )
    items_df = make_df(
        spark, [*ITEMS, (None, "same")], "item_id long, text string"
    ).withColumn("term", F.lit("extra"))
    assert rows_of(search(index, items_df, block_queries=block)) == rank_brute_force(
        DOCS, ITEMS
    )


def test_corpus_without_terms_returns_no_results(spark):
    index = build_index(documents(spark, [(1, None), (2, "?!")]))
    assert search(index, make_df(spark, ITEMS, "item_id long, text string")).isEmpty()


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 70), st.integers(0, 40)),
        st.integers(0, 4),
        min_size=1,
        max_size=300,
    ),
    st.data(),
)
def test_treap_returns_top_k_columns_for_any_matrix(points, data):
    (rows, columns), values = np.array(list(points)).T, np.array(list(points.values()))
    matrix = np.zeros((rows.max() + 1, columns.max() + 1), np.int64)
    matrix[rows, columns] = values
    query_rows = np.array(
        sorted(data.draw(st.sets(st.integers(0, rows.max()), min_size=1)))
    )
    weighted_sums = (query_rows % 3 + 1) @ matrix[query_rows]
    expected = [
        column
        for column in np.argsort(-weighted_sums, kind="stable")[:3]
        if weighted_sums[column]
    ]

    restored_treap = K2Treap.from_buffers(
        K2Treap.build(rows, columns, values).to_buffers()
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(k2_treap, "_RANGES_AT_ONCE", 2)
        top_columns, scores = restored_treap.top_columns(
            query_rows, query_rows % 3 + 1, 3
        )
    assert (list(top_columns), list(scores)) == (
        expected,
        list(weighted_sums[expected]),
    )


def test_treap_is_compact_and_prunes_low_scoring_ranges(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 1000, (64, 8192)) * (rng.random((64, 8192)) < 0.2)
    matrix[:, 5000:5003] = 100_000
    rows, columns = np.nonzero(matrix)
    treap = K2Treap.build(rows, columns, matrix[rows, columns])
    assert sum(map(len, treap.to_buffers())) < 3.5 * len(rows)

    visit_counts, original_visit = [], K2Treap._visit
    monkeypatch.setattr(
        K2Treap,
        "_visit",
        lambda *args: visit_counts.append(len(args[1].node)) or original_visit(*args),
    )
    assert list(
        treap.top_columns(np.arange(0, 64, 2), np.ones(32, np.int64), 3)[0]
    ) == [5000, 5001, 5002]
    assert sum(visit_counts) < len(rows) / 20


@given(st.lists(st.integers(0, 2**56 - 1) | st.integers(0, 3), max_size=40))
def test_packed_ints_round_trip(values):
    assert (
        list(PackedInts.of(np.array(values, np.int64))[np.arange(len(values))])
        == values
    )

from __future__ import annotations

import pickle
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotehouse.llm.fm_index import FMIndex
from quotehouse.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of


def passages_with_owners(max_symbol: int):
    return st.lists(
        st.tuples(st.lists(st.integers(1, max_symbol), max_size=14), st.integers(0, 4)),
        min_size=1,
        max_size=6,
    )


def flat(passages):
    symbols, owners = zip(*passages)
    return (
        np.array(sum(symbols, []), np.int64),
        np.array(list(map(len, symbols))),
        np.array(owners),
    )


@settings(deadline=None, max_examples=200)
@given(passages_with_owners(3), passages_with_owners(5))
def test_matching_statistics_match_brute_force(indexed, queries):
    indexed.append(([1], 4))
    expected = [
        max(
            length
            for length in range(len(query) - start + 1)
            if not length
            or any(
                owner < query_owner
                and bytes(query[start : start + length]) in bytes(passage)
                for passage, owner in indexed
            )
        )
        for query, query_owner in queries + indexed
        for start in range(len(query))
    ]
    assert (
        FMIndex(*flat(indexed)).matching_statistics(*flat(queries + indexed)).tolist()
        == expected
    )


def test_serialized_index_uses_under_ten_bytes_per_word():
    symbols = np.random.default_rng(0).integers(1, 30_000, 80_000)
    assert len(
        pickle.dumps(FMIndex(symbols, np.full(2000, 40), np.arange(2000)))
    ) < 10 * len(symbols)


def deduplicate_words_reference(rows: list[tuple], window: int) -> list[tuple]:
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = words_of(text), set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed.update(range(i, i + window))
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


@pytest.mark.parametrize("window", [3, 13, 50])
def test_substring_deduplication_matches_sliding_window_reference(spark, window):
    rng = random.Random(window)
    shared_text = generate_text(1, 70)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[5000:9000],
        "la " * 900,
        "la " * 60,
        f"{generate_text(3, 60)} " * 2,
    ]
    texts += [
        f"{generate_text(seed, 20)}\n{shared_text}\t {generate_text(-seed, 9)}"
        for seed in range(10, 70)
    ]
    texts += [
        f"{generate_text(seed, 20)} {' '.join(shared_text.split()[:8])} {generate_text(seed // 2, 20)}"
        for seed in range(100, 140)
    ]
    texts += [" ".join(rng.choices("ab", k=120)) for _ in range(30)]
    texts += [f"{generate_text(seed, 5)} {'ha ho ' * 40}" for seed in range(200, 260)]
    texts += [
        generate_text(4, size) for size in (window - 1, window, window, window + 1)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows.append(rows[20])

    docs_df = documents(spark, [*rows, (None, shared_text)])
    result_rows = remove_repeated_substrings(docs_df, window, counts=True).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in result_rows
    ]
    assert sorted(actual) == deduplicate_words_reference(rows, window)
    assert all(
        row.text == dict(rows)[row.doc_id] for row in result_rows if not row.n_removed
    )
    assert {row.cuts for row in result_rows} == {"extra"}


def test_preserves_whitespace_around_removed_span(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "  Start\n\na  b\tc\nend. ")])
    result_df = remove_repeated_substrings(docs_df, 3)
    assert result_df.columns == docs_df.columns
    assert sorted(row.text for row in result_df.collect()) == [
        "  Start\n\nend. ",
        "a b c",
    ]

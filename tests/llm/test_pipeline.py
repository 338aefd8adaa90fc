from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotehouse.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    words_of,
)

PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 80, lang), lang, [None, "web"][n % 2])
    for n, lang in enumerate([*SYLLABLES] * 12, 100)
]
SEEDED_DOCS = [
    (1, f"{generate_text(3, 90)} {PASSAGE}", "en", "web"),
    (2, generate_text(4, 20_000), None, "web"),
    (10, None, "en", "web"),
    (11, "123 456", None, None),
    (12, "", "de", "web"),
    (20, f"{generate_text(4, 20_000)} with a new end", "en", "web"),
    (None, generate_text(5, 80), "en", "web"),
    (30, f"{PASSAGE}\n{generate_text(6, 90)}", "en", "web"),
    (31, PASSAGE, "en", "web"),
    (40, f"{generate_text(7, 200)} {ITEM}", "en", "web"),
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return tmp_path


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = documents(spark, [*SEEDED_DOCS, *CLEAN_DOCS, CLEAN_DOCS[0]])
    remaining_ids = {row[0] for row in SEEDED_DOCS + CLEAN_DOCS}
    columns = docs_df.columns
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {20, None}, {31}, {40}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, str(folder))),
            remaining_ids - dropped_ids,
        )
        rows = docs_df.collect()
        assert (
            docs_df.columns == columns and {row.doc_id for row in rows} == remaining_ids
        )

    assert len(rows) == len(remaining_ids) and {
        row[name] for row in rows for name in CONFLICTING_COLUMNS
    } == {"extra"}
    expected = {row[0]: row[1] for row in SEEDED_DOCS + CLEAN_DOCS} | {
        30: generate_text(6, 90)
    }
    assert all(
        words_of(row.text) == words_of(expected[row.doc_id])
        and row.n_chars == len(row.text)
        for row in rows
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack(spark, docs_df, str(folder)).collect()
    } == remaining_ids


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_null_and_empty_text(spark, folder, name, stage):
    result_df = stage(
        spark, documents(spark, list(enumerate(EDGE_CASE_TEXTS))), str(folder)
    )
    expected_ids = {
        doc_id
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        if words_of(text) or name != "substring_dedup"
    }
    assert {row.doc_id for row in result_df.collect()} == expected_ids


def test_empty_corpus_returns_empty_result(spark, folder):
    documents(spark, []).write.parquet(str(folder / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()

"""The queries on the sample tables and on empty ones."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from quotehouse.llm import queries, sql
from tests.llm.corpus import get_reference_encoder
from tests.support import assert_results_equal, get_sample_dir

TABLES = ("documents", "embeddings", "pages", "benchmark")
EXPECTED_SCHEMAS = {
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.token_file_digests: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.document_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.repeated_passage_removal: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.packed_pieces: (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint"
    ),
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.benchmark_leaks: "doc_id:bigint,item_id:bigint",
    queries.near_duplicate_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.page_main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.benchmark_search_results: "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
}


def sample(name: str):
    return pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")


def test_empty_tables_give_no_rows_and_the_usual_columns(spark, tmp_path):
    for name in TABLES:
        pq.write_table(sample(name).slice(0, 0), tmp_path / f"{name}.parquet")

    def check(query) -> None:
        result = query(spark, str(tmp_path))
        assert result.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[query]}"
        ), query.__name__
        assert not result.collect(), query.__name__

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check, EXPECTED_SCHEMAS))


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passage_removal,
        queries.benchmark_leaks,
        queries.near_duplicate_documents,
        queries.benchmark_search_results,
    ],
    ids=lambda query: query.__name__,
)
def test_against_sql(spark, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, sample(name))
        expected = connection.sql(getattr(sql, query.__name__.upper())).to_arrow_table()
    assert expected.num_rows
    assert_results_equal(query(spark, get_sample_dir("sf0.001")), expected)


def test_token_digests_are_those_of_the_tokenizer(spark):
    encode = get_reference_encoder("byte_bpe_50k.json")
    found = queries.token_file_digests(spark, get_sample_dir("sf0.001"))
    expected = {
        row["doc_id"]: zlib.crc32(np.array([*encode(row["text"]), 2], "<u4"))
        for row in sample("documents").to_pylist()
    }
    assert {row.doc_id: row.ids_crc32 for row in found.collect()} == expected


def test_held_out_languages_are_right(spark):
    truth = {row["doc_id"]: row["lang"] for row in sample("documents").to_pylist()}
    found = queries.document_languages(spark, get_sample_dir("sf0.001")).collect()
    assert [row.held_out for row in found] == [
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in found
    ]
    assert (
        np.mean([row.lang_pred == truth[row.doc_id] for row in found if row.held_out])
        >= 0.95
    )


def test_the_sample_s_shards_are_even_and_gapless(spark):
    found = queries.document_shards(spark, get_sample_dir("sf0.001")).toPandas()
    texts = {
        row["doc_id"]: row["text"].encode() for row in sample("documents").to_pylist()
    }
    assert sorted(zip(found["doc_id"], found["size"], found["text_crc32"])) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert all(
        sorted(shard["slot"]) == list(range(len(shard)))
        for _, shard in found.groupby("shard")
    )
    assert (
        (found.groupby("shard")["size"].sum() - found["size"].sum() / 8).abs()
        <= found["size"].max()
    ).sum() == 8


def test_the_sample_s_pieces_hold_the_tokenizer_s_ids_and_fill_the_windows(spark):
    encode = get_reference_encoder("word_bpe_49k.json")
    pieces = queries.packed_pieces(spark, get_sample_dir("sf0.001"))
    ids = {
        row["doc_id"]: np.array([*encode(row["text"]), 1], "<u4")
        for row in sample("documents").to_pylist()
    }
    taken, place = dict.fromkeys(ids, 0), 0
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert (piece.start, piece.sequence_id, piece.offset) == (
            taken[piece.doc_id],
            *divmod(place, 2048),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        taken[piece.doc_id], place = piece.start + piece.length, place + piece.length
    assert taken == {doc_id: len(own) for doc_id, own in ids.items()}


def test_the_sample_s_urls_follow_the_longest_rule_or_else_their_purity(spark):
    urls = {row["page_id"]: urlsplit(row["url"]) for row in sample("pages").to_pylist()}
    found = queries.url_verdicts(spark, get_sample_dir("sf0.001")).collect()
    assert sorted(row[:3] for row in found) == sorted(
        (key, url.netloc.lower(), url.path) for key, url in urls.items()
    )
    for row in found:
        fitting = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        assert (row.rule, row.verdict) == max(
            fitting, default=(0, None, "block" if row.purity >= 0.5 else "allow")
        )[1:]


def test_recall_of_the_nearest_embeddings(spark):
    table = pq.read_table(f"{get_sample_dir('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = {
        (query, other)
        for query, unit in zip(ids, units)
        if query % 50 == 0
        for other in ids[
            np.argsort(np.where(ids == query, 2, -(units @ unit)), kind="stable")[:5]
        ]
    }
    found = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, get_sample_dir("sf0.1")).collect()
    }
    assert len(found) == len(nearest) and len(found & nearest) >= 0.95 * len(nearest)

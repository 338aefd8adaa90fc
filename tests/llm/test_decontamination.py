from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quotehouse.llm import decontamination
from quotehouse.llm.decontamination import (
    MISS_RATE,
    choose_lsh_bands,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, rows_of

ITEM_SCHEMA = "item_id long, text string"
ITEMS = {
    1: generate_text(1, 14),
    2: generate_text(2, 44),
    3: generate_text(3, 404),
    4: "two words",
}


def part(item_id: int, start: int, end: int) -> str:
    return " ".join(ITEMS[item_id].split()[start:end])


DOCS = [
    (
        10,
        f"{generate_text(10, 20_000)} {ITEMS[1].upper()}! {generate_text(11, 20_000)}",
    ),
    (11, f"{generate_text(12, 50)} {part(2, 0, 24)} {generate_text(13, 50)}"),
    (12, f"{generate_text(12, 50)} {part(2, 0, 23)} {generate_text(13, 50)}"),
    (
        13,
        f"{part(3, 0, 104)} {generate_text(14, 9_000)} {part(3, 300, 404)}, {ITEMS[2]}",
    ),
    (14, generate_text(15, 3_000)),
    *enumerate(EDGE_CASE_TEXTS, 20),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(
        spark,
        [
            *ITEMS.items(),
            (2, ITEMS[2]),
            (5, None),
            (6, ""),
            (7, "?!"),
            (None, ITEMS[1]),
        ],
        ITEM_SCHEMA,
    )


@pytest.mark.parametrize(
    "bloom_words", [1 << 21, 2], ids=["roomy filters", "crowded filters"]
)
def test_detects_full_partial_and_non_contiguous_matches(
    spark, benchmark, monkeypatch, bloom_words
):
    monkeypatch.setattr(decontamination, "_MAX_BLOOM_WORDS", bloom_words)
    docs_df = documents(spark, [*DOCS, DOCS[1], (None, ITEMS[1])]).withColumn(
        "digest", F.lit("extra")
    )
    assert rows_of(find_contamination(docs_df, benchmark)) == [
        (10, 1, 10, 10, 1.0),
        (11, 2, 20, 40, 0.5),
        (11, 2, 20, 40, 0.5),
        (13, 2, 40, 40, 1.0),
        (13, 3, 200, 400, 0.5),
        (24, 4, 1, 1, 1.0),
    ]
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in rows_of(clean_df.select("doc_id"))] == [
        12,
        14,
        20,
        21,
        22,
        23,
        25,
        26,
        27,
        28,
    ]


def test_empty_benchmark_returns_no_matches(spark, benchmark):
    assert find_contamination(documents(spark, DOCS), benchmark.limit(0)).isEmpty()


def test_detects_short_and_non_ascii_items_in_long_documents(spark):
    item_variants = {
        "Xylophone": "xylophone",
        "who wrote moby dick": "Who wrote Moby-Dick?",
        "six words stand in curly quotes": "“six words stand in curly quotes”",
        "été élève école écrit étude égale": "ÉTÉ E\u0301LÈVE ÉCOLE ÉCRIT ÉTUDE ÉGALE",
        "长江是中国最长的河流": "我们知道长江是中国最长的河流了。",
    }
    texts = [*item_variants.values(), "moby dick who wrote", "xylophones", "中国河流"]
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 150)} {text} {generate_text(-n, 150)}")
            for n, text in enumerate(texts)
        ],
    )
    matches_df = find_contamination(
        docs_df, make_df(spark, list(enumerate(item_variants)), ITEM_SCHEMA)
    )
    assert rows_of(matches_df.select("doc_id", "item_id", "containment")) == [
        (n, n, 1.0) for n in range(len(item_variants))
    ]


def test_matches_brute_force_near_threshold_in_single_scan(spark):
    def get_shingles(text: str) -> set[tuple]:
        return set(zip(*(text.split()[start:] for start in range(5))))

    rng = random.Random(0)
    rows_read = spark.sparkContext.accumulator(0)
    items = [generate_text(n, int(6 * 1.15**n)) for n in range(42)]
    docs = []
    for words in [item.split() for item in items] * 4:
        length = 4 + round(rng.uniform(0.45, 0.6) * (len(words) - 4))
        start = rng.randint(0, len(words) - length)
        docs.append(
            f"{generate_text(100 + len(docs), 300)} {' '.join(words[start : start + length])}"
        )
    doc_shingles = list(map(get_shingles, docs))
    item_shingles = list(map(get_shingles, items))
    expected = [
        (d, i)
        for d, doc in enumerate(doc_shingles)
        for i, item in enumerate(item_shingles)
        if 2 * len(doc & item) >= len(item)
    ]

    docs_df = documents(spark, list(enumerate(docs)))
    instrumented_df = docs_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        docs_df.schema,
    )
    matches_df = find_contamination(
        instrumented_df, make_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    )
    assert (
        rows_of(matches_df.select("doc_id", "item_id")) == expected
        and len(expected) > 80
    )
    assert rows_read.value == len(docs)


def test_lsh_bands_get_stricter_with_item_size_within_miss_rate():
    assert [
        choose_lsh_bands(size, 0.5) for size in (1, 10, 127, 128, 255, 512, 9000)
    ] == [
        *[(1, 1), (6, 1), (20, 1)],
        *[(49, 2), (49, 2), (104, 3), (215, 4)],
    ]
    assert all(
        (1 - 0.5**rows) ** bands <= MISS_RATE
        for bands, rows in (choose_lsh_bands(2**n, 0.5) for n in range(6, 15))
    )

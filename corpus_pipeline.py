"""Five-stage pipeline from raw documents to packed training sequences, materialized after each stage.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including any extra ones. Every stage accepts an
empty DataFrame, and text is never truncated, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    substrings,
)
from quotehouse.llm.queries import read_table
from quotehouse.llm.tokenizing import resolve_tokenizer_path
from quotehouse.sources.scratch import materialize

MIN_REPEAT_WORDS = 50
# Allowed ``lang`` values; None allows every language that is labeled in the corpus.
LANGUAGES: tuple[str, ...] | None = None


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below 0.5 for all ``LANGUAGES``.

    The model is trained on rows with a ``lang`` label. Rows with nulls in other columns and
    duplicate rows are kept.
    """
    return language.filter_by_language(
        docs, language.train_language_model(docs), min_score=0.5, languages=LANGUAGES
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of documents sharing 80% of their five-word shingles.

    Duplicate rows are reduced to one, rows with a null ID are dropped, and documents with no
    words are kept.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and update ``n_chars``.

    Rows are dropped if the ID is null or the text is null, blank or left with no words. Duplicate
    rows all get the same output text.
    """
    deduped_df = substrings.remove_repeated_substrings(docs, MIN_REPEAT_WORDS).where(
        F.col("text").rlike(r"[^ \t-\r]")
    )
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Nulls and duplicate rows are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences that each reflect the source mixture.

    Returns the segments of each sequence with their token IDs. Null text yields only the EOS
    token, a null source is treated as its own source, and rows with a null ID are dropped.
    Duplicate rows are each packed.
    """
    return packing.pack_mixture(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Queries that run each operator with its production settings on full tables from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm import (
    decontamination,
    language,
    lexical_search,
    near_duplicates,
    neighbours,
    packing,
    sharding,
    style_tree,
    substrings,
    token_files,
    urls,
)
from quotehouse.llm.tokenizing import resolve_tokenizer_path
from quotehouse.sources.datasets import get_dataset_path
from quotehouse.sources.scratch import materialize, new_scratch_path

SHARDS = 8
URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_dataset_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose ID is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    tokenized_docs = token_files.read_documents(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents by language, source and length into eight shards of roughly equal byte size."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs_with_size = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    metadata = materialize(docs_with_size.withColumn("log_size", F.log2("size")))
    total_bytes = metadata.agg(F.sum("size")).first()[0] or 1
    shards = sharding.kd_tree_shards(
        metadata, ["lang", "source", "log_size"], target_bytes=-(-total_bytes // SHARDS)
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "lang",
        "source",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on 75% of the documents and predict the language of all of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(~is_held_out()))
    return language.identify_language(
        docs.select("doc_id", is_held_out().alias("held_out"), "text"), model
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word sequence that occurs in an earlier document, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substrings.remove_repeated_substrings(docs, window=13, counts=True)
    # The pattern skips single spaces, which are by far the most common whitespace and need no replacement.
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences that each match the corpus's source distribution."""
    pieces = packing.pack_mixture(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to how many pages with its URL template are junk."""
    return urls.classify_urls(
        urls.label_by_text(read_table(spark, data_dir, "pages")), URL_RULES
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least half of the item."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over two-word shingles."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, min_percent=80
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with site boilerplate removed."""
    return style_tree.extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k=10)

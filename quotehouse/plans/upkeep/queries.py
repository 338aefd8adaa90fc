"""Queries that run the maintenance jobs on a data directory. They write to new tables and leave the input unchanged."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.operators.joins import split_by_bloom_filter
from quotehouse.plans.loading import migration
from quotehouse.plans.upkeep import corrections, export, identity, in_place, repairs
from quotehouse.sources import datasets
from quotehouse.sources.named_tables import open_table
from quotehouse.sources.scratch import ScratchDir, materialize, new_scratch_path
from quotehouse.sources.tables import Table, partition_by_day, quote_table


def scrub_nan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with NaN replaced by null and return the changed rows."""
    scrubbed = repairs.scrub_nan(datasets.quotes(spark, data_dir))
    table = quote_table(spark, new_scratch_path(spark, "scrubbed"))
    table.replace(scrubbed, clustered=table.is_clustered(scrubbed))
    return scrubbed.where(F.col("values_nulled") > 0)


def renumber_serial_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with a gapless index and return each row's new and old index."""
    renumbered = repairs.renumber(datasets.quotes(spark, data_dir))
    quote_table(spark, new_scratch_path(spark, "renumbered")).replace(
        renumbered, clustered=True
    )
    return renumbered.select(
        F.col("index").alias("new_index"), "old_index", "timestamp", "rank", "id"
    )


def dedupe_replayed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history deduplicated by timestamp and asset, and return its rows with a ``copies`` count."""
    schema = StructType(
        schemas.STORED_QUOTE.fields + schemas.required(copies=schemas.LONG)
    )
    table = Table(
        spark, new_scratch_path(spark, "compacted"), schema, partition_by_day()
    )
    quotes = datasets.quotes(spark, data_dir)
    with ScratchDir(spark) as scratch:
        possible_duplicates, unique_rows = split_by_bloom_filter(
            quotes, scratch.keep(repairs.find_duplicate_keys(quotes)), schemas.QUOTE_KEY
        )
        parts = unique_rows.withColumn(
            "copies", F.lit(1).cast("long")
        ), repairs.drop_replays(possible_duplicates)
        return table.replace_in_parts(
            *parts, clustered=table.is_clustered(quotes)
        ).read()


def thin_old_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history downsampled to closing quotes before the last 30 days, and return the retained rows."""
    table = quote_table(spark, new_scratch_path(spark, "thinned"))
    retained = table.replace(repairs.thin(datasets.quotes(spark, data_dir))).read()
    return retained.select("index", "timestamp", "id", "priceusd")


def reload_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the history from the landed responses and return per-day row counts."""
    table = datasets.copy_quotes_table(spark, data_dir)
    return corrections.reload_responses(datasets.responses(spark, data_dir), table)


def upsert_corrected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records into a copy of the history and return the upserted rows."""
    table = datasets.copy_quotes_table(spark, data_dir)
    return corrections.upsert_records(
        datasets.staged_records(spark, data_dir),
        table,
        new_scratch_path(spark, "rejects"),
    )


def named_table_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert, reload and deduplicate a catalog copy of the history, returning daily SQL aggregates after each step."""
    database = f"trial_{uuid.uuid4().hex}"
    history = datasets.quotes(spark, data_dir)
    table_name = migration.initialize_named_table(
        spark, database, "quotes", history, new_scratch_path(spark, "quotes")
    ).name

    def compute_daily_stats(step: str) -> DataFrame:
        sql = """
            SELECT :step AS step, snapshot_date AS day, count(*) AS row_count,
                   count(priceusd) AS priced_rows, sum(rank) AS rank_sum, max(timestamp) AS last_at
            FROM IDENTIFIER(:name) GROUP BY snapshot_date
        """
        return materialize(spark.sql(sql, {"step": step, "name": table_name}))

    staged = datasets.staged_records(spark, data_dir)
    rejects_path = new_scratch_path(spark, "rejects")
    corrections.upsert_records(staged, open_table(spark, table_name), rejects_path)
    upsert_stats = compute_daily_stats("upsert")
    corrections.reload_responses(
        datasets.responses(spark, data_dir), open_table(spark, table_name)
    )
    reload_stats = compute_daily_stats("reload")
    in_place.dedupe(open_table(spark, table_name))
    return reduce(
        DataFrame.union, [upsert_stats, reload_stats, compute_daily_stats("dedupe")]
    )


def sorted_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as sorted text files and read the rows back."""
    export_path = new_scratch_path(spark, "export")
    export.export_history(datasets.quotes(spark, data_dir), export_path)
    return export.read_export(spark, export_path).select(
        "position",
        "id",
        "stamp_text",
        "timestamp",
        "priceusd",
        "index",
        "name",
        "explorer",
    )


def asset_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 asset dimension and return its contents."""
    table = Table(
        spark, new_scratch_path(spark, "assets"), identity.ASSET_VERSION_SCHEMA
    )
    with ScratchDir(spark) as scratch:
        return table.replace(
            identity.build_asset_versions(datasets.quotes(spark, data_dir), scratch)
        ).read()

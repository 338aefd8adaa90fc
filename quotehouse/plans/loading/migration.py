"""Initialize the time-series table in a data directory or as a named catalog table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.functions.clock import utc_date
from quotehouse.sources import datasets
from quotehouse.sources.named_tables import CatalogTable
from quotehouse.sources.tables import QUOTE_LAYOUT, Table, quote_table

log = logging.getLogger(__name__)


def initialize_table(
    spark: SparkSession, data_dir: str, history: DataFrame | None = None
) -> Table:
    """Create the data directory and its quote table if they don't exist, and migrate ``history`` into it.

    The history is written as a single load, and only if the table has no loads yet, so this is safe
    to rerun after a success or a failure. A null in a required column fails the migration.
    """
    datasets.create_data_folder(spark, data_dir)
    table = quote_table(
        spark, datasets.get_dataset_path(data_dir, "asset_quotes")
    ).create()
    _migrate_history(history, table)
    log.info(
        "Tables in %s: %s", data_dir, ", ".join(datasets.list_tables(spark, data_dir))
    )
    return table


def initialize_named_table(
    spark: SparkSession,
    database: str,
    name: str,
    history: DataFrame | None = None,
    location: str | None = None,
) -> CatalogTable:
    """Like :func:`initialize_table`, but for a database and table in the session catalog, queryable by name in SQL."""
    table = CatalogTable(spark, f"{database}.{name}", *QUOTE_LAYOUT, location).create()
    _migrate_history(history, table)
    log.info("Table %s lies in %s", table.name, table.path)
    return table


def summarize_quotes_by_day(quotes: DataFrame) -> DataFrame:
    """Return daily row, snapshot and asset counts and the ``index`` range, for validating a migration."""
    return quotes.groupBy(utc_date().alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("timestamp").alias("snapshots"),
        F.count_distinct("id").alias("assets"),
        F.min("index").alias("min_index"),
        F.max("index").alias("max_index"),
    )


def _migrate_history(history: DataFrame | None, table: Table) -> None:
    basis = table.basis(exclusive=True)
    if history is not None and not basis.version.loads:
        table.widen(history.drop(table.partitioning.name).schema.toNullable().fields)
        table.append(history, table.is_clustered(history), basis)

"""Read the collector's tables from a data directory using explicit schemas.

Each table is stored as ``NAME.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.functions import clock
from quotehouse.sources.files import HadoopFileSystem
from quotehouse.sources.named_tables import resolve_history_table
from quotehouse.sources.scratch import new_scratch_path
from quotehouse.sources.tables import Table, quote_table

SCHEMAS = {
    "asset_quotes": schemas.STORED_QUOTE,
    "api_responses": schemas.RESPONSE,
    "fetch_requests": schemas.REQUEST,
    "staged_records": schemas.STAGED_RECORD,
    "column_batches": schemas.COLUMN_BATCH,
    "quote_lookups": schemas.LOOKUP,
}

# By default, Spark's file source skips files more than a week older than the newest file it has seen.
_UNLIMITED_MAX_FILE_AGE = "36500d"


def get_dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def create_data_folder(spark: SparkSession, data_dir: str) -> None:
    """Create the data directory if it doesn't exist."""
    HadoopFileSystem(spark, data_dir).make_folder()


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the tables in the data directory."""
    return [
        entry.removesuffix(".parquet")
        for entry in HadoopFileSystem(spark, data_dir).glob("*.parquet")
    ]


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read stored quotes from a ``Table``, including its added columns, or fall back to plain Parquet."""
    table = resolve_history_table(spark, path)
    return (
        table.read()
        if table.exists()
        else read_parquet(spark, path, schemas.STORED_QUOTE)
    )


def read_history_between(
    spark: SparkSession, path: str, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Read stored quotes in ``[since, until)``, including ``snapshot_date``, which tables use for partition pruning."""
    table = quote_table(spark, path)
    quotes = (
        table.scan()
        if table.exists()
        else read_history(spark, path).select("*", table.partitioning.value())
    )
    if since:
        quotes = quotes.where(
            (F.col("snapshot_date") >= since.date())
            & (F.col("timestamp") >= clock.timestamp_literal(since))
        )
    if until:
        quotes = quotes.where(
            (F.col("snapshot_date") <= until.date())
            & (F.col("timestamp") < clock.timestamp_literal(until))
        )
    return quotes


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, processing each new file once."""
    if not HadoopFileSystem(spark, path).exists():
        raise FileNotFoundError(f"Nothing to stream at {path}")
    if Table(spark, path, schema).exists():
        raise ValueError(
            f"{path} is a table, whose files include failed and replaced loads; follow its loads instead"
        )
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_MAX_FILE_AGE
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source requires a directory or a glob, so use a glob to support single files too.
    parent_dir, _, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{name}}}" if parent_dir else f"{{{name}}}")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a batch DataFrame."""
    if name == "asset_quotes":
        return read_history(spark, get_dataset_path(data_dir, name)).select(
            *schemas.STORED_QUOTE.names
        )
    return read_parquet(spark, get_dataset_path(data_dir, name), SCHEMAS[name])


def stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a streaming DataFrame."""
    return stream_parquet(
        spark, get_dataset_path(data_dir, name), SCHEMAS[name], max_files_per_trigger
    )


def get_quote_source(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> Table | DataFrame:
    """Return the quote source for an incremental job: the ``Table`` if it exists, otherwise a Parquet file stream."""
    table = quote_table(spark, get_dataset_path(data_dir, "asset_quotes"))
    return (
        table
        if table.exists()
        else stream(spark, data_dir, "asset_quotes", max_files_per_trigger)
    )


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "asset_quotes")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "api_responses")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "fetch_requests")


def staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "staged_records")


def column_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "column_batches")


def lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "quote_lookups")


def copy_quotes_table(spark: SparkSession, data_dir: str) -> Table:
    """Copy the stored quotes to a new scratch table, so a job can run without modifying the original."""
    table = quote_table(spark, new_scratch_path(spark, "quotes"))
    history = quotes(spark, data_dir)
    table.append(history, table.is_clustered(history))
    return table

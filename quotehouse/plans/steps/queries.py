"""Queries that run each operator against the relevant table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schedule, schemas
from quotehouse.operators import columns, envelopes, numbering, query
from quotehouse.plans.loading import records
from quotehouse.sources import datasets, jdbc, sinks
from quotehouse.sources.scratch import materialize, new_scratch_path
from quotehouse.sources.tables import quote_table
from quotehouse.streaming import ingest

_ANSWERS_BY_KIND = """
    SELECT request.kind, response.status, count(*) AS responses, min(response.fetched_at) AS first_at
    FROM {requests} AS request
    JOIN (SELECT DISTINCT request_id, fetched_at, status FROM {responses}) AS response USING (request_id)
    WHERE response.status IS DISTINCT FROM :good
    GROUP BY ALL
"""


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed response and return its outcome and record count."""
    parsed = envelopes.parse_envelopes(
        datasets.responses(spark, data_dir), on_error="tag"
    )
    return parsed.select(
        "request_id", "landed_at", "outcome", F.array_size("records").alias("records")
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record, with its position and original JSON keys."""
    keys = F.array_join(F.map_keys("record"), ",")
    return _read_feed_records(spark, data_dir).select(
        "request_id", "pos", keys.alias("keys")
    )


def with_batch_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index records by their position in the response."""
    return numbering.with_batch_index(_read_feed_records(spark, data_dir)).select(
        "request_id", "fetched_at", "index"
    )


def with_serial_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index records sequentially, continuing from the maximum stored index."""
    record_positions = _read_feed_records(spark, data_dir).drop("record")
    return numbering.with_serial_index(
        record_positions, datasets.quotes(spark, data_dir)
    )


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest transform without a sink and return the typed records with any validation error."""
    responses = records.unique_bodies(datasets.responses(spark, data_dir))
    tagged = records.ingest_snapshots(responses, index="batch", on_error="tag")
    fields_if_valid = [
        F.when(F.col(columns.ERROR_COLUMN).isNull(), F.col(name)).alias(name)
        for name in schemas.FEED_FIELDS
    ]
    return tagged.select(
        "request_id",
        "index",
        "timestamp",
        *fields_if_valid,
        F.col(columns.ERROR_COLUMN).alias("reason"),
    )


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into a new, empty table and return its contents."""
    table = quote_table(spark, new_scratch_path(spark, "quotes"))
    quarantine = records.get_quarantine_table(
        spark, new_scratch_path(spark, "quarantine")
    )
    responses = datasets.stream(spark, data_dir, "api_responses")
    ingest.ingest_incremental(
        responses, table, quarantine, new_scratch_path(spark, "progress")
    )
    return table.read()


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged string records to the quote table's column types."""
    return columns.cast_columns(
        datasets.staged_records(spark, data_dir), schemas.QUOTE_TYPES
    )


def enforce_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the quote schema on the typed staged records, reporting each row's first missing required column."""
    validated = columns.enforce_schema(
        cast_columns(spark, data_dir), schemas.QUOTE, "tag", keep=["record_id"]
    )
    return validated.withColumnRenamed(columns.ERROR_COLUMN, "lacks")


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN values and ``nan`` strings in the stored quotes with null."""
    return columns.nan_to_null(datasets.quotes(spark, data_dir))


def timestamp_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored quotes' timestamps as fixed-width strings."""
    return columns.timestamp_to_text(
        datasets.quotes(spark, data_dir).select("index", "id", "timestamp")
    )


def run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests by kind and status, using a parameterized SQL query with a join."""
    tables = {
        "requests": datasets.requests(spark, data_dir),
        "responses": datasets.responses(spark, data_dir),
    }
    sort_order = "responses desc, kind, status"
    return query.run_query(
        spark, _ANSWERS_BY_KIND, {"good": 200}, order_by=sort_order, tables=tables
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes whose supply exceeds half of the asset's maximum supply."""
    return query.filter_rows(
        datasets.quotes(spark, data_dir), "maxsupply > 0 AND supply > maxsupply / 2"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the history by price descending, nulls first."""
    quotes = datasets.quotes(spark, data_dir).select(
        "priceusd", "timestamp", "id", "index"
    )
    return query.sort_rows(quotes, "priceusd desc, timestamp, id, index")


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent quotes."""
    quotes = datasets.quotes(spark, data_dir).select("timestamp", "rank", "id", "index")
    return query.limit_rows(
        query.sort_rows(quotes, "timestamp desc, rank, id, index"), 100
    )


def append_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scheduled requests to a new database table and read them back."""
    with jdbc.trial_table(spark, "requests") as (database, table):
        table_schema = StructType(
            schemas.required(row=schemas.LONG) + schemas.REQUEST.fields
        )
        jdbc.create_table(spark, database, table, table_schema, serial="row")
        jdbc.append_jdbc(
            datasets.requests(spark, data_dir), database, table, atomic=True
        )
        return materialize(
            jdbc.read_jdbc(spark, database, table, partition="row").drop("row")
        )


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC days that have no stored quotes and are therefore missing from the daily reports."""
    return schedule.missing_days(datasets.quotes(spark, data_dir), zone="UTC")


def _read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.extract_feed_records(
        records.unique_bodies(datasets.responses(spark, data_dir))
    )

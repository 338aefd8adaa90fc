"""Job entry points for schedulers: plain functions with configurable sources and targets.

Each job is also a subcommand of ``python -m quotehouse``. Secrets are read from environment
variables, never from arguments, which are visible to other users on the same machine.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import UTC, date, datetime
from typing import Literal
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from quotehouse import catalog, schedule, schemas
from quotehouse.operators.query import filter_rows, limit_rows, run_query, sort_rows
from quotehouse.plans.loading import (
    daily_run,
    handoff,
    inserts,
    migration,
    mirror,
    snapshots,
    widening,
)
from quotehouse.plans.loading.records import LoadReport, get_quarantine_table
from quotehouse.plans.lookups import stored
from quotehouse.plans.upkeep import corrections, in_place
from quotehouse.plans.upkeep.export import export_history
from quotehouse.sources import datasets, jdbc
from quotehouse.sources.feed import WAVE_SIZE, FeedConfig, land_responses
from quotehouse.sources.named_tables import resolve_history_table, open_table
from quotehouse.sources.tables import Table
from quotehouse.streaming import assets, health, prices
from quotehouse.streaming.ingest import ingest_incremental

API_KEY_VARIABLE = "QUOTEHOUSE_API_KEY"
CONNECTION_VARIABLES = {
    "user": "QUOTEHOUSE_DB_USER",
    "password": "QUOTEHOUSE_DB_PASSWORD",
    "driver": "QUOTEHOUSE_DB_CLASS",
}

_REPAIRS = {
    "scrub": in_place.scrub,
    "dedupe": in_place.dedupe,
    "thin": in_place.thin,
    "renumber": in_place.renumber,
}


def setup(spark: SparkSession, data: str, history: str | None = None) -> DataFrame:
    """Create a data directory and its quote table if missing, and run a one-time backfill of historical quotes."""
    history_df = datasets.read_history(spark, history) if history else None
    return migration.summarize_quotes_by_day(
        migration.initialize_table(spark, data, history_df).read()
    )


def setup_table(
    spark: SparkSession,
    database: str,
    table: str,
    history: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Create a database and quote table in the Spark catalog if missing, so jobs and SQL can reference it by name."""
    history_df = datasets.read_history(spark, history) if history else None
    return migration.summarize_quotes_by_day(
        migration.initialize_named_table(
            spark, database, table, history_df, location
        ).read()
    )


def run_daily(
    spark: SparkSession,
    data: str,
    url: str | None = None,
    requests: str | None = None,
    first_day: date = schedule.FIRST_DAY,
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Fetch, land and load all due requests, from either a URL called once per day or a table of planned requests."""
    if (url is None) == (requests is None):
        raise ValueError("Give either a URL or a table of requests")
    now = datetime.now(UTC)
    if requests:
        requests_df = datasets.read_parquet(spark, requests, schemas.REQUEST)
    else:
        requests_df = schedule.build_daily_requests(
            spark,
            url,
            first_day,
            now.astimezone(ZoneInfo(schedule.SCHEDULE_TIMEZONE)).date(),
        )
    return daily_run.run_due_requests(
        requests_df,
        FeedConfig(_get_api_key()),
        data,
        now.replace(tzinfo=None),
        wave_size=wave_size,
    )


def fetch(
    spark: SparkSession,
    requests: str,
    landing: str,
    timeout: float = 30.0,
    attempts: int = 4,
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Call the feed for each planned request with no landed response, and return response counts by status."""
    feed_config = FeedConfig(_get_api_key(), timeout=timeout, max_attempts=attempts)
    responses_df = land_responses(
        datasets.read_parquet(spark, requests, schemas.REQUEST),
        feed_config,
        landing,
        wave_size,
    )
    return responses_df.groupBy("status").count()


def load(
    spark: SparkSession, source: str, target: str, quarantine: str, strict: bool = False
) -> LoadReport:
    """Append records from landed responses to a table."""
    responses_df = _read_responses(spark, source)
    quarantine_table = get_quarantine_table(spark, quarantine)
    if strict:
        return snapshots.load_snapshots_strictly(
            responses_df, resolve_history_table(spark, target), quarantine_table
        )
    return snapshots.load_snapshots(
        responses_df, resolve_history_table(spark, target), quarantine_table
    )


def load_widening(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> LoadReport:
    """Append records from landed responses with schema evolution, adding a string column for each new field."""
    return widening.load_widening(
        _read_responses(spark, source), resolve_history_table(spark, target), quarantine
    )


def load_database(
    spark: SparkSession,
    source: str,
    jdbc_url: str,
    table: str,
    quarantine: str,
    connections: int = 8,
) -> LoadReport:
    """Append records from landed responses to a database table that generates its own row IDs."""
    return snapshots.load_snapshots_to_database(
        _read_responses(spark, source),
        _database(jdbc_url, connections),
        table,
        get_quarantine_table(spark, quarantine),
    )


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> LoadReport:
    """Incrementally load the responses landed since the last run, writing each record exactly once."""
    responses_df = datasets.stream_parquet(
        spark, source, schemas.RESPONSE, files_per_batch
    )
    table = resolve_history_table(spark, target)
    quarantine_table = get_quarantine_table(spark, quarantine)
    return ingest_incremental(responses_df, table, quarantine_table, checkpoint, every)


def transform(spark: SparkSession, source: str, target: str) -> LoadReport:
    """Flatten and timestamp records from landed responses, and write them to a handoff table."""
    return handoff.transform(
        _read_responses(spark, source), handoff.handoff_table(spark, target)
    )


def load_text(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    from_handoff: bool = False,
) -> LoadReport:
    """Cast text records from a staging or handoff table and append them to the quote table."""
    records_df, key_fields = _read_text_records(spark, source, from_handoff)
    return handoff.append_to_history(
        records_df, resolve_history_table(spark, target), quarantine, key_fields
    )


def load_text_database(
    spark: SparkSession,
    source: str,
    jdbc_url: str,
    table: str,
    quarantine: str,
    from_handoff: bool = False,
    connections: int = 8,
) -> LoadReport:
    """Cast text records from a staging or handoff table and append them to a database quote table."""
    records_df, key_fields = _read_text_records(spark, source, from_handoff)
    return handoff.append_to_database(
        records_df, _database(jdbc_url, connections), table, quarantine, key_fields
    )


def publish(
    spark: SparkSession,
    source: str,
    jdbc_url: str,
    table: str,
    quarantine: str,
    connections: int = 8,
) -> LoadReport:
    """Append staged text records to a database table atomically and idempotently."""
    return handoff.publish_text_records(
        _staged(spark, source), _database(jdbc_url, connections), table, quarantine
    )


def insert(spark: SparkSession, source: str, target: str, quarantine: str) -> str:
    """Insert columnar batches (one array per column), skipping rows whose timestamp and asset already exist."""
    batches_df = datasets.read_parquet(spark, source, schemas.COLUMN_BATCH)
    return f"Inserted {inserts.insert_calls(batches_df, resolve_history_table(spark, target), quarantine).count()} rows"


def insert_text(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> LoadReport:
    """Cast staged text records and insert those whose timestamp and asset no other job has written."""
    return inserts.insert_records(
        _staged(spark, source), resolve_history_table(spark, target), quarantine
    )


def insert_database(
    spark: SparkSession,
    source: str,
    jdbc_url: str,
    table: str,
    quarantine: str,
    keys: str = "timestamp, id",
    connections: int = 8,
) -> str:
    """Insert columnar batches (one array per column) into a database table, skipping existing keys."""
    batches_df = datasets.read_parquet(spark, source, schemas.COLUMN_BATCH)
    database = _database(jdbc_url, connections)
    key_columns = [name.strip() for name in keys.split(",")]
    return f"Inserted {inserts.insert_calls_into_database(batches_df, database, table, quarantine, key_columns)} rows"


def sync(
    spark: SparkSession, jdbc_url: str, table: str, target: str, connections: int = 8
) -> LoadReport:
    """Sync a history table from a database quote table, including late-arriving rows, reading only days with new rows."""
    return mirror.sync_from_database(
        _database(jdbc_url, connections), table, resolve_history_table(spark, target)
    )


def upsert(spark: SparkSession, source: str, target: str, quarantine: str) -> str:
    """Upsert staged text records into a quote table, matching on timestamp and asset."""
    upserted_df = corrections.upsert_records(
        _staged(spark, source), open_table(spark, target), quarantine
    )
    return f"Merged {upserted_df.count()} quotes"


def reload(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite stored snapshots with records from the landed responses that have the same timestamp."""
    return corrections.reload_responses(
        _read_responses(spark, source), open_table(spark, target)
    )


def repair(
    spark: SparkSession,
    target: str,
    step: Literal["scrub", "dedupe", "thin", "renumber"],
) -> str:
    """Clean up a quote table in place, rewriting only the affected daily partitions."""
    return f"Rewrote {len(_REPAIRS[step](open_table(spark, target)))} days"


def compact(spark: SparkSession, target: str, max_loads: int = 1) -> list[str]:
    """Compact a table's small loads and list its obsolete directories."""
    table = open_table(spark, target)
    table.compact(max_loads)
    return table.obsolete_folders()


def export(spark: SparkSession, source: str, target: str) -> None:
    """Export stored quotes to a new directory of sorted text files."""
    export_history(datasets.read_history(spark, source), target)


def watch(
    spark: SparkSession,
    data: str,
    target: str,
    subject: Literal[
        "prices", "listings", "bars", "jumps", "health", "incidents", "overdue"
    ],
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update a streaming table from new files in a data directory and return its contents."""
    state_path = f"{target}/state"
    checkpoint = f"{target}/progress"

    def read_stream(name: str) -> DataFrame:
        return datasets.stream(spark, data, name, files_per_batch)

    if subject == "prices":
        table = assets.current_price_table(spark, state_path)
        assets.track_prices(read_stream("api_responses"), table, checkpoint, every)
    elif subject == "listings":
        table = assets.listing_table(spark, state_path)
        assets.track_listings(
            read_stream("api_responses"),
            datasets.quotes(spark, data),
            table,
            checkpoint,
            every,
        )
    elif subject == "bars":
        table = prices.bar_table(spark, state_path)
        prices.track_hourly_bars(
            datasets.get_quote_source(spark, data, files_per_batch),
            table,
            checkpoint,
            every,
        )
    elif subject == "jumps":
        jump_tracker = prices.PriceJumpTracker(spark, state_path)
        jump_tracker.run(
            datasets.get_quote_source(spark, data, files_per_batch), checkpoint, every
        )
        return jump_tracker.alerts()
    elif subject == "overdue":
        overdue_tracker = health.OverdueTracker(spark, state_path)
        overdue_tracker.run(
            read_stream("fetch_requests"),
            read_stream("api_responses"),
            checkpoint,
            every,
        )
        table = overdue_tracker.alerts
    else:
        monitor = health.FeedMonitor(spark, state_path)
        monitor.run(read_stream("api_responses"), checkpoint, every)
        return monitor.health() if subject == "health" else monitor.incidents()
    return table.read()


def query(
    spark: SparkSession,
    data: str,
    sql: str,
    value: Mapping[str, str] | None = None,
    column: Mapping[str, str] | None = None,
    where: str | None = None,
    order_by: str | None = None,
    limit: int | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Run SQL on the tables in a data directory, then filter, sort and limit the result."""
    for name in set(datasets.list_tables(spark, data)).intersection(datasets.SCHEMAS):
        if name == "asset_quotes":
            df = datasets.read_history_between(
                spark, datasets.get_dataset_path(data, name), since, until
            )
        else:
            df = datasets.read(spark, data, name)
        df.createOrReplaceTempView(name)
    return run_query(spark, sql, value, where, order_by, limit, columns=column)


def query_table(
    spark: SparkSession,
    source: str,
    sql: str,
    value: Mapping[str, str] | None = None,
    where: str | None = None,
    order_by: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Run SQL on a named table, registering it first if the session catalog is not persistent."""
    open_table(spark, source)
    return run_query(spark, sql, value, where, order_by, limit)


def lookup(
    spark: SparkSession, source: str, lookups: str, whole: bool = False
) -> DataFrame:
    """Run a batch of lookups against a quote table, reading only the requested days and assets."""
    lookups_df = datasets.read_parquet(spark, lookups, schemas.LOOKUP)
    table = open_table(spark, source)
    return (
        stored.get_asset_histories(lookups_df, table)
        if whole
        else stored.run_lookups_on_table(lookups_df, table)
    )


def scan(
    spark: SparkSession,
    jdbc_url: str,
    table: str | None = None,
    sql: str | None = None,
    partition: str | None = None,
    connections: int = 8,
    where: str | None = None,
    select: str | None = None,
    order_by: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read a database table or query in parallel, with predicate, projection and top-N pushdown."""
    database = _database(jdbc_url, connections)
    if table and not sql:
        df = jdbc.read_top_n(spark, database, table, where, order_by, limit, partition)
    else:
        df = filter_rows(jdbc.read_jdbc(spark, database, table, sql, partition), where)
        df = limit_rows(sort_rows(df, order_by), limit)
    return df.select(*(name.strip() for name in select.split(","))) if select else df


def query_database(
    spark: SparkSession,
    jdbc_url: str,
    sql: str,
    where: str | None = None,
    order_by: str | None = None,
    limit: int | None = None,
    partition: str | None = None,
    snapshot: bool = False,
    connections: int = 8,
) -> DataFrame:
    """Run SQL on a database in its native dialect, pushing down the filter, sort and limit."""
    database = _database(jdbc_url, connections)
    return jdbc.query_database(
        spark, database, sql, where, order_by, limit, partition, snapshot
    )


def report(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Run a registered report, or dry-run a registered job without modifying the data directory."""
    queries = catalog.all_queries()
    if name not in queries:
        raise ValueError(f"No report is called {name!r}")
    return queries[name](spark, data)


def _get_api_key() -> str:
    if not os.environ.get(API_KEY_VARIABLE):
        raise ValueError(f"Set {API_KEY_VARIABLE} to the feed's key")
    return os.environ[API_KEY_VARIABLE]


def _database(jdbc_url: str, connections: int) -> jdbc.Database:
    options = {
        option: os.environ[env_var]
        for option, env_var in CONNECTION_VARIABLES.items()
        if env_var in os.environ
    }
    return jdbc.Database(jdbc_url, options, connections)


def _read_responses(spark: SparkSession, source: str) -> DataFrame:
    return datasets.read_parquet(spark, source, schemas.RESPONSE)


def _read_text_records(
    spark: SparkSession, source: str, from_handoff: bool
) -> tuple[DataFrame, list[StructField]]:
    if from_handoff:
        return handoff.handed_over(Table.open(spark, source)), handoff.HANDOFF_KEY
    return _staged(spark, source), handoff.STAGED_KEY


def _staged(spark: SparkSession, source: str) -> DataFrame:
    return datasets.read_parquet(spark, source, schemas.STAGED_RECORD)

"""Run the streaming jobs on a data directory until all available input is processed.

Each job writes to new tables and leaves the input directory unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse import schemas
from quotehouse.plans.loading.records import get_quarantine_table
from quotehouse.sources import datasets
from quotehouse.sources.scratch import new_scratch_path
from quotehouse.streaming import assets, health, ingest, prices


def incremental_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed responses into a copy of the quote history without duplicates and return the new rows."""
    table = datasets.copy_quotes_table(spark, data_dir)
    quarantine = get_quarantine_table(spark, new_scratch_path(spark, "quarantine"))
    responses = datasets.stream(spark, data_dir, "api_responses")
    ingest.ingest_incremental(
        responses, table, quarantine, new_scratch_path(spark, "progress")
    )
    return table.read(loads=table.loads()[1:]).select(*schemas.QUOTE_COLUMNS)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each asset's latest price as responses arrive and return the final table."""
    table = assets.current_price_table(spark, new_scratch_path(spark, "current_prices"))
    assets.track_prices(
        datasets.stream(spark, data_dir, "api_responses"),
        table,
        new_scratch_path(spark, "progress"),
    )
    return table.read()


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record assets that appear in the feed for the first time and return the final table."""
    table = assets.listing_table(spark, new_scratch_path(spark, "listings"))
    responses = datasets.stream(spark, data_dir, "api_responses")
    assets.track_listings(
        responses,
        datasets.quotes(spark, data_dir),
        table,
        new_scratch_path(spark, "progress"),
    )
    return table.read()


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly OHLC bars as quotes are appended and return the final table."""
    table = prices.bar_table(spark, new_scratch_path(spark, "hourly_bars"))
    prices.track_hourly_bars(
        datasets.get_quote_source(spark, data_dir),
        table,
        new_scratch_path(spark, "progress"),
    )
    return table.read().drop("opened_at", "closed_at")


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price moves of 20% or more and return the final alerts."""
    tracker = prices.PriceJumpTracker(spark, new_scratch_path(spark, "price_jumps"))
    tracker.run(
        datasets.get_quote_source(spark, data_dir), new_scratch_path(spark, "progress")
    )
    return tracker.alerts()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's error and late-arrival metrics over sliding one-hour windows."""
    return _run_feed_monitor(spark, data_dir).health()


def stream_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed API calls grouped into incidents."""
    return _run_feed_monitor(spark, data_dir).incidents()


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scheduled requests with no response within 15 minutes and return the final alerts."""
    tracker = health.OverdueTracker(spark, new_scratch_path(spark, "overdue"))
    requests = datasets.stream(spark, data_dir, "fetch_requests")
    tracker.run(
        requests,
        datasets.stream(spark, data_dir, "api_responses"),
        new_scratch_path(spark, "progress"),
    )
    return tracker.alerts.read().drop("scheduled_at")


def _run_feed_monitor(spark: SparkSession, data_dir: str) -> health.FeedMonitor:
    monitor = health.FeedMonitor(spark, new_scratch_path(spark, "feed_monitor"))
    monitor.run(
        datasets.stream(spark, data_dir, "api_responses"),
        new_scratch_path(spark, "progress"),
    )
    return monitor

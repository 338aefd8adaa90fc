"""Entry points that run the feed reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse import schedule
from quotehouse.plans.feed import calls, fields, reconciliation, tokens
from quotehouse.sources import datasets
from quotehouse.sources.scratch import new_scratch_path
from quotehouse.sources.tables import Table


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled days that have no stored snapshot."""
    return schedule.missing_days(datasets.quotes(spark, data_dir))


def classify_response_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed response body by its parse outcome."""
    return calls.classify_responses(datasets.responses(spark, data_dir))


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled requests that need a retry."""
    return calls.find_requests_to_retry(
        datasets.requests(spark, data_dir), datasets.responses(spark, data_dir)
    )


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run day's scheduled and manual calls: succeeded, failed, unanswered and caught up late."""
    return calls.summarize_runs(
        datasets.requests(spark, data_dir), datasets.responses(spark, data_dir)
    )


def flatten_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every feed record to one row per value, including nested and unknown fields."""
    return fields.flatten_records(datasets.responses(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's keys by casing and type, with when each was first and last seen."""
    return fields.profile_fields(datasets.responses(spark, data_dir))


def daily_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily record rejection rate for each failed validation rule."""
    return fields.compute_rejection_rates(datasets.responses(spark, data_dir))


def reconcile_landed_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed quotes with stored quotes over their overlapping time range."""
    return reconciliation.reconcile(
        datasets.responses(spark, data_dir), datasets.quotes(spark, data_dir)
    )


def token_address_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of assets, chains and contract addresses, and return its contents."""
    table = Table(
        spark, new_scratch_path(spark, "token_addresses"), tokens.TOKEN_ADDRESS_SCHEMA
    )
    return table.replace(
        tokens.build_address_history(datasets.responses(spark, data_dir))
    ).read()


def token_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of assets connected by shared token contracts."""
    return tokens.find_token_families(
        tokens.extract_token_addresses(datasets.responses(spark, data_dir))
    )

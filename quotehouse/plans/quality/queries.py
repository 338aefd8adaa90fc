"""Entry points that run the data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse.plans.quality import plausibility, profiles
from quotehouse.sources import datasets


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values that casting would null or truncate, per column."""
    return profiles.count_cast_failures(datasets.staged_records(spark, data_dir))


def daily_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, NaNs, signs and range of every measure per day."""
    return profiles.profile_measures(datasets.quotes(spark, data_dir))


def snapshot_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate loads and conflicting prices per stored snapshot."""
    return profiles.audit_snapshots(datasets.quotes(spark, data_dir))


def asset_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges within each asset's history."""
    return profiles.find_coverage_gaps(datasets.quotes(spark, data_dir))


def missing_rank_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rank ranges missing from each daily run, which indicate lost pages."""
    return profiles.find_rank_gaps(datasets.quotes(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers shared by multiple assets on the same day."""
    return profiles.find_ticker_collisions(datasets.quotes(spark, data_dir))


def quote_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quotes with invalid or inconsistent measures."""
    return plausibility.find_rule_violations(datasets.quotes(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods of two days or more with an unchanged price."""
    return plausibility.find_stale_price_runs(datasets.quotes(spark, data_dir))


def price_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the prices more than ten times above or below their rolling median."""
    return plausibility.detect_price_spikes(datasets.quotes(spark, data_dir))


def reported_rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's ranks with ranks recomputed from market caps."""
    return plausibility.audit_reported_ranks(datasets.quotes(spark, data_dir))


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reported 24-hour changes that disagree with the stored prices."""
    return plausibility.audit_reported_changes(datasets.quotes(spark, data_dir))

"""Entry points that run the loads against a data directory. They write to new tables and leave it unchanged."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse import schemas
from quotehouse.plans.loading import migration
from quotehouse.plans.loading.records import get_quarantine_table
from quotehouse.sources import datasets, jdbc, sinks
from quotehouse.sources.named_tables import resolve_history_table
from quotehouse.sources.scratch import materialize, new_scratch_path


def create_and_migrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history to a new data directory twice, to exercise idempotency, and return a daily summary."""
    new_data_dir = new_scratch_path(spark, "database")
    history = datasets.quotes(spark, data_dir)
    migration.initialize_table(spark, new_data_dir, history)
    return migration.summarize_quotes_by_day(
        migration.initialize_table(spark, new_data_dir, history).read()
    )

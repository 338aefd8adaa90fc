"""Ingest responses incrementally, writing each record exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quotehouse.operators import numbering
from quotehouse.operators.columns import ERROR_COLUMN, filter_valid_rows
from quotehouse.operators.selection import filter_new_rows
from quotehouse.plans.loading.records import (
    LoadReport,
    to_quarantine_rows,
    deduplicate_and_sort_responses,
    typed_records,
)
from quotehouse.schemas import QUOTE_KEY
from quotehouse.sources.scratch import ScratchDir
from quotehouse.sources.sinks import build_bounds_aggregates, read_within_bounds
from quotehouse.sources.tables import Table
from quotehouse.streaming.runner import run_stream


def ingest_incremental(
    responses: DataFrame,
    table: Table,
    quarantine: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> LoadReport:
    """Append the stream's valid records, skipping those whose timestamp and asset are already stored.

    Each micro-batch is deduplicated against the target table's matching date partitions, so neither a
    replayed batch nor a lost checkpoint creates duplicates. Those dates are observed while the batch is
    parsed. ``index`` continues from the maximum stored value, even with concurrent writers.

    Records are parsed in order and materialized once. Only their keys are shuffled to identify the new
    records, which are then written to the table directly from the materialized data.
    """
    table.create()
    quarantine.create()
    loaded_count = quarantined_count = 0

    def load_batch(batch_df: DataFrame, scratch: ScratchDir) -> None:
        nonlocal loaded_count, quarantined_count
        quarantine_bounds, table_bounds, error_metrics = (
            Observation(),
            Observation(),
            Observation(),
        )
        typed_df = typed_records(deduplicate_and_sort_responses(batch_df)).observe(
            error_metrics, F.count(ERROR_COLUMN).alias("rows")
        )
        observed_df = typed_df.observe(
            quarantine_bounds, *build_bounds_aggregates(quarantine)
        ).observe(table_bounds, *build_bounds_aggregates(table))
        records_df = scratch.keep(
            observed_df.withColumn("index", F.monotonically_increasing_id())
        )

        if error_metrics.get["rows"]:
            quarantined_ids_df = (
                read_within_bounds(quarantine, **quarantine_bounds.get)
                .select("request_id")
                .distinct()
            )
            quarantined_count += quarantine.append(
                to_quarantine_rows(records_df).join(
                    quarantined_ids_df, "request_id", "left_anti"
                )
            ).count()

        valid_df, basis = filter_valid_rows(records_df), table.basis(
            QUOTE_KEY, serial=True
        )
        new_keys_df = filter_new_rows(
            valid_df.select(*QUOTE_KEY, "index"),
            read_within_bounds(table, **table_bounds.get),
            QUOTE_KEY,
            "index",
        )
        numbered_df = numbering.filter_and_renumber(
            valid_df, new_keys_df, "index", basis.greatest + 1, scratch
        )
        loaded_count += table.append(numbered_df, clustered=True, basis=basis).count()

    run_stream(responses, checkpoint, load_batch, trigger_interval)
    return LoadReport(table.path, loaded_count, quarantined_count).logged()

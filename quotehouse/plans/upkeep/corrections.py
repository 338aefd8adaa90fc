"""Backfills and upserts for the quote history. Each rewrites only the affected daily partitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse import schemas
from quotehouse.functions.clock import utc_date
from quotehouse.operators import numbering
from quotehouse.operators.columns import filter_valid_rows
from quotehouse.operators.joins import bloom_semi_join, skew_join
from quotehouse.operators.selection import first_per_key
from quotehouse.plans.loading import handoff, widening
from quotehouse.plans.loading.records import typed_records, unique_bodies
from quotehouse.plans.upkeep.repairs import first_filled
from quotehouse.schemas import QUOTE_KEY
from quotehouse.sources.scratch import ScratchDir, materialize
from quotehouse.sources.sinks import upsert_by_keys, read_overlapping_rows
from quotehouse.sources.tables import Table

_ROW_COUNT_COLUMNS = ("rows_before", "rows_removed", "rows_added", "rows_after")


def reload_responses(responses: DataFrame, table: Table) -> DataFrame:
    """Replace stored snapshots with the valid records of the responses that have the same timestamp.

    Reloaded rows are indexed by position, which makes the reload idempotent, and populate any columns
    added by schema evolution. Returns per-day row counts: before, removed, added and after.
    """
    before = table.read()
    records = materialize(typed_records(unique_bodies(responses), keep_raw=False))
    added = numbering.with_batch_index(filter_valid_rows(records))
    reloaded_timestamps = added.select("timestamp").distinct()
    overlapping = read_overlapping_rows(added, table, ["timestamp"]).select("timestamp")
    removed = skew_join(overlapping, reloaded_timestamps, ["timestamp"], "left_semi")
    upsert_by_keys(_with_added_fields(added, responses, table), table, ["timestamp"])

    labelled_dfs = [
        df.select(utc_date().alias("day"), F.lit(name).alias("counted_as"))
        for name, df in zip(_ROW_COUNT_COLUMNS, [before, removed, added, table.read()])
    ]
    count_exprs = [
        F.count_if(F.col("counted_as") == name).alias(name)
        for name in _ROW_COUNT_COLUMNS
    ]
    return reduce(DataFrame.union, labelled_dfs).groupBy("day").agg(*count_exprs)


def upsert_records(staged: DataFrame, table: Table, rejects_path: str) -> DataFrame:
    """Upsert the latest staged version of each quote, replacing all stored rows with the same key.

    An updated quote keeps the lowest index of the rows it replaces and a new quote gets the next serial
    index, so the upsert is idempotent. Updated quotes also keep their values for columns added by schema
    evolution, which staged records don't have. Returns the upserted quotes as stored, with ``rows_replaced``.
    """
    keys = list(QUOTE_KEY)
    basis = table.basis(serial=True)
    added_columns = widening.added_columns(table)
    inherited_aggs = [
        first_filled(name).alias(f"inherited_{i}")
        for i, name in enumerate(added_columns)
    ]
    typed = handoff.typed_text_records(staged)
    handoff.set_aside(typed, rejects_path)
    with ScratchDir(table.spark) as scratch:
        latest_records = scratch.keep(
            first_per_key(filter_valid_rows(typed).drop("raw"), keys, "record_id desc")
        )
        existing_by_key = (
            bloom_semi_join(
                read_overlapping_rows(latest_records, table, keys), latest_records, keys
            )
            .groupBy(*keys)
            .agg(
                F.min("index").alias("kept_index"),
                F.count("*").alias("rows_replaced"),
                *inherited_aggs,
            )
        )
        joined = latest_records.join(existing_by_key, keys, "left").fillna(
            0, ["rows_replaced"]
        )
        numbered = numbering.assign_row_numbers(
            joined.orderBy(*keys),
            "new_index",
            basis.greatest + 1,
            counted=F.col("kept_index").isNull(),
        )
    merged = numbered.withColumn("index", F.coalesce("kept_index", "new_index"))
    inherited_columns = (
        F.col(f"inherited_{i}").alias(name) for i, name in enumerate(added_columns)
    )
    load = upsert_by_keys(
        merged.select(*schemas.STORED_QUOTE.names, *inherited_columns),
        table,
        keys,
        basis,
    )
    return (
        load.read()
        .select(*schemas.QUOTE_COLUMNS)
        .join(merged.select(*keys, "rows_replaced"), keys)
    )


def _with_added_fields(
    records: DataFrame, responses: DataFrame, table: Table
) -> DataFrame:
    if not table.added_columns():
        return records
    join_keys = [field.name for field in handoff.HANDOFF_KEY]
    return materialize(
        widening.with_added_fields(
            records.join(handoff.flat_records(responses), join_keys, "left"), table
        )
    )

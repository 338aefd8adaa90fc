"""Repairs applied to a table in place.

Each job first scans only the columns it needs to find the affected daily partitions. It rewrites
and returns only those partitions, so a nightly run doesn't copy history that is already clean.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse import schemas
from quotehouse.functions.clock import utc_date
from quotehouse.plans.upkeep import repairs
from quotehouse.sources.scratch import ScratchDir
from quotehouse.sources.tables import Table


def scrub(table: Table) -> list[str]:
    """Replace NaN measures and ``nan`` explorer URLs with null."""
    return _rewrite_days(
        table,
        repairs.scrub_nan(_read_quotes(table)).where(F.col("values_nulled") > 0),
        repairs.scrub_nan,
    )


def dedupe(table: Table) -> list[str]:
    """Deduplicate the table to one row per timestamp and asset."""
    basis = table.basis()
    with ScratchDir(table.spark) as scratch:
        duplicate_keys = scratch.keep(repairs.find_duplicate_keys(_read_quotes(table)))
        partitions = table.partitions_of(duplicate_keys)
        if partitions:
            table.rewrite(
                duplicate_keys,
                lambda df: _apply_repair(df, repairs.drop_replays),
                partitions,
                basis,
            )
    return partitions


def thin(table: Table, full_days: int = repairs.FULL_RETENTION_DAYS) -> list[str]:
    """Downsample data older than the last ``full_days`` days to each asset's daily closing quote."""
    quotes = _read_quotes(table)
    daily_counts = (
        quotes.where(repairs.is_past_retention(quotes, full_days))
        .groupBy("id", utc_date().alias("day"))
        .agg(F.max("timestamp").alias("timestamp"), F.count("*").alias("rows"))
    )
    return _rewrite_days(
        table, daily_counts.where(F.col("rows") > 1), repairs.closing_quotes
    )


def renumber(table: Table) -> list[str]:
    """Reassign ``index`` as a single gapless sequence. This rewrites every partition."""
    basis = table.basis()
    return table.replace(
        _apply_repair(table.read(), repairs.renumber), clustered=True, basis=basis
    ).partitions


def _read_quotes(table: Table) -> DataFrame:
    return table.read().select(*schemas.STORED_QUOTE.names)


def _rewrite_days(
    table: Table, affected_rows: DataFrame, repair: Callable[[DataFrame], DataFrame]
) -> list[str]:
    partitions = table.partitions_of(affected_rows)
    basis = table.basis()
    if partitions:
        table.replace(
            _apply_repair(table.read(partitions), repair), partitions, basis=basis
        )
    return partitions


def _apply_repair(df: DataFrame, repair: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``repair``, aliasing added columns so their feed-supplied names can't collide with its helper columns."""
    added_columns = [
        name for name in df.columns if name not in schemas.STORED_QUOTE.names
    ]
    aliases = {name: f"_added_{i}" for i, name in enumerate(added_columns)}
    repaired = repair(df.withColumnsRenamed(aliases))
    return repaired.select(
        *schemas.STORED_QUOTE.names,
        *(F.col(alias).alias(name) for name, alias in aliases.items()),
    )

"""Lookups against a maintained table, using partition pruning and data skipping.

Day partitions outside every lookup's time range are never listed. In the remaining partitions, files
and pages without a requested asset are skipped, because the table keeps its files sorted by asset.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.clock import utc_date
from quotehouse.operators.joins import build_key_filter, skew_join
from quotehouse.plans.lookups import bulk
from quotehouse.sources.tables import Table


def run_lookups_on_table(lookups: DataFrame, table: Table) -> DataFrame:
    """Run :func:`~quotehouse.plans.lookups.bulk.answer_lookups` on a pruned read of the current table version."""
    valid_lookups = bulk.filter_valid_lookups(lookups)
    version = table.basis().version
    days = get_requested_days(
        valid_lookups,
        {day for load_days in version.loads.values() for day in load_days},
    )
    return bulk.answer_lookups(
        lookups,
        build_key_filter(valid_lookups, "id")(table.read(days, version=version)),
    )


def get_asset_histories(assets: DataFrame, table: Table) -> DataFrame:
    """Return all rows whose ``id`` is in ``assets``, including any added columns. Null and duplicate ids are ignored."""
    asset_ids = assets.select("id").dropna().distinct()
    candidate_rows = build_key_filter(asset_ids, "id")(table.read())
    return skew_join(candidate_rows, asset_ids, ["id"], "left_semi").to(
        candidate_rows.schema
    )


def get_requested_days(lookups: DataFrame, stored_days: Collection[str]) -> list[str]:
    """Return the stored days within any lookup's ``from_ts`` to ``to_ts`` range, treating null as unbounded.

    Only the latest end date per start date is collected, so driver memory scales with days rather than lookups.
    """
    days = sorted(map(date.fromisoformat, stored_days))
    if not days:
        return []
    start_day = F.greatest(utc_date("from_ts"), F.lit(days[0]))
    end_day = F.least(utc_date("to_ts"), F.lit(days[-1]))
    ranges = (
        lookups.where(start_day <= end_day)
        .groupBy(start_day)
        .agg(F.max(end_day))
        .collect()
    )
    return [
        day.isoformat()
        for day in days
        if any(start <= day <= end for start, end in ranges)
    ]

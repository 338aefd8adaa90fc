"""Incrementally maintain price bars and price alerts as quotes are appended."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quotehouse import schemas
from quotehouse.functions import clock
from quotehouse.functions.measures import is_positive
from quotehouse.operators import timeline
from quotehouse.operators.joins import build_key_filter, skew_join
from quotehouse.plans.series import get_valid_prices
from quotehouse.schemas import DATE, DOUBLE, LONG, TIMESTAMP, TEXT
from quotehouse.sources.scratch import ScratchDir
from quotehouse.sources.tables import (
    MergeOnReadTable,
    Table,
    partition_by_day,
    partition_by_hash,
)
from quotehouse.streaming.runner import consume_changes

# Open and close timestamps are stored so that partial bars can be merged across batches.
HOURLY_BAR_SCHEMA = StructType(
    schemas.required(
        id=TEXT,
        hour_start=TIMESTAMP,
        open=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        close=DOUBLE,
        opened_at=TIMESTAMP,
        closed_at=TIMESTAMP,
    )
)
PRICE_SCHEMA = StructType(
    schemas.required(id=TEXT, timestamp=TIMESTAMP, priceusd=DOUBLE)
)
JUMP_SCHEMA = StructType(
    schemas.optional(
        previous_at=TIMESTAMP, previous_price=DOUBLE, priceusd=DOUBLE, change=DOUBLE
    )
)
# The highest version per key takes precedence. A null jump is a tombstone that retracts the alert.
ALERT_CHANGE_SCHEMA = StructType(
    schemas.required(id=TEXT, timestamp=TIMESTAMP, version=LONG)
    + schemas.optional(jump=JUMP_SCHEMA)
)
PRICED_DAYS_SCHEMA = StructType(
    schemas.required(id=TEXT, version=LONG, days=ArrayType(DATE))
)


def bar_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, path, HOURLY_BAR_SCHEMA, partition_by_day("hour_start"), _merge_bars
    )


def track_hourly_bars(
    quotes: Table | DataFrame,
    table: MergeOnReadTable,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain one OHLC bar per asset and clock hour. Merging a row into its bar is idempotent."""

    def process_batch(
        batch_df: DataFrame, replaced_days: list[str] | None, _: ScratchDir
    ) -> None:
        partial_bars = batch_df.where(is_positive("priceusd")).select(
            "id",
            clock.floor_timestamp("timestamp", timedelta(hours=1)).alias("hour_start"),
            *(
                F.col("priceusd").alias(name)
                for name in ("open", "high", "low", "close")
            ),
            *(F.col("timestamp").alias(name) for name in ("opened_at", "closed_at")),
        )
        _clear_partitions(table, replaced_days)
        table.merge(partial_bars)

    consume_changes(quotes, checkpoint, process_batch, every)


class PriceJumpTracker:
    """Maintain alerts for prices that moved by ``threshold`` or more from the asset's previous price.

    A late-arriving price can insert, update or retract its own alert and that of the next price,
    regardless of the gap between them. Alongside the alerts, ``folder`` therefore stores all prices
    partitioned by day and an index of the days on which each asset has prices. Each batch uses the
    index to find its adjacent days, reads only the affected partitions filtered to its own assets,
    and appends only the alerts that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = 0.2,
        buckets: int = 16,
    ):
        self._changes = MergeOnReadTable(
            spark,
            f"{folder}/alerts",
            ALERT_CHANGE_SCHEMA,
            partition_by_day(),
            _get_latest_alerts,
            lookup="id",
        )
        self._prices = Table(
            spark, f"{folder}/prices", PRICE_SCHEMA, partition_by_day(), lookup="id"
        )
        self._priced_days = MergeOnReadTable(
            spark,
            f"{folder}/priced_days",
            PRICED_DAYS_SCHEMA,
            partition_by_hash("id", buckets),
            _get_latest_priced_days,
            lookup="id",
        )
        self._threshold = threshold

    def alerts(self) -> DataFrame:
        """Return the active alerts as ``id, timestamp, previous_at, previous_price, priceusd, change``."""
        return (
            self._changes.read()
            .where(F.col("jump").isNotNull())
            .select("id", "timestamp", "jump.*")
        )

    def run(
        self, quotes: Table | DataFrame, checkpoint: str, every: str | None = None
    ) -> None:
        consume_changes(quotes, checkpoint, self._apply, every)

    def _apply(
        self, batch_df: DataFrame, replaced_days: list[str] | None, scratch: ScratchDir
    ) -> None:
        """Process one batch. The day index is written last so that a replayed batch finds the same days."""
        _clear_partitions(self._prices, replaced_days)
        new_prices = self._prices.append(
            batch_df.select(*PRICE_SCHEMA.names).where(is_positive("priceusd"))
        ).read()
        changed_assets = scratch.keep(self._changed_assets(new_prices, replaced_days))
        self._renew_alerts(scratch.keep(_get_affected_days(changed_assets)))
        self._priced_days.merge(
            changed_assets.where("list_changed").select(*PRICED_DAYS_SCHEMA.names)
        )

    def _changed_assets(
        self, new_prices: DataFrame, replaced_days: list[str] | None
    ) -> DataFrame:
        """Return assets with their updated ``days`` and the ``changed_days`` that gained or lost prices."""
        batch_days = new_prices.groupBy("id").agg(
            F.collect_set(clock.utc_date()).alias("new_days")
        )
        day_index = self._priced_days.read()
        day_index = (
            build_key_filter(new_prices, "id")(day_index)
            if replaced_days == []
            else day_index
        )
        old_days, new_days = (
            F.coalesce(name, F.array()) for name in ("days", "new_days")
        )
        removed_days = (
            old_days
            if replaced_days is None
            else F.array_intersect(old_days, F.lit(replaced_days).cast("array<date>"))
        )
        updated_days = F.array_sort(
            F.array_union(F.array_except(old_days, removed_days), new_days)
        )
        return batch_days.join(
            day_index, "id", "left" if replaced_days == [] else "full"
        ).select(
            "id",
            (F.coalesce("version", F.lit(0)) + 1).alias("version"),
            updated_days.alias("days"),
            F.array_union(removed_days, new_days).alias("changed_days"),
            (updated_days != old_days).alias("list_changed"),
        )

    def _renew_alerts(self, affected_days: DataFrame) -> None:
        day_flags = (
            affected_days.groupBy(F.col("day").cast("string"))
            .agg(F.bool_or("renew"))
            .collect()
        )
        days_to_read = [day for day, _ in day_flags]
        days_to_recompute = [day for day, recompute in day_flags if recompute]

        filter_assets = build_key_filter(affected_days, "id")
        stored_prices = filter_assets(self._prices.read(days_to_read))
        prices = get_valid_prices(
            skew_join(
                stored_prices.withColumn("day", clock.utc_date()),
                affected_days,
                ["id", "day"],
            ),
            "renew",
        )
        price_point = F.struct("timestamp", "priceusd")
        hot_keys = timeline.long_series(stored_prices)
        lagged_prices = timeline.with_lag_lead(
            prices, ["id"], "timestamp", price_point, {"previous": -1}, hot_keys
        )
        jump = F.struct(
            F.col("previous.timestamp").alias("previous_at"),
            F.col("previous.priceusd").alias("previous_price"),
            "priceusd",
            (F.col("priceusd") / F.col("previous.priceusd") - 1).alias("change"),
        )
        price_changes = lagged_prices.where("renew").select(
            "id", "timestamp", jump.alias("jump")
        )
        recomputed_alerts = price_changes.where(F.abs("jump.change") >= self._threshold)

        stored_alerts = filter_assets(self._changes.read(days_to_recompute)).withColumn(
            "day", clock.utc_date()
        )
        existing_alerts = stored_alerts.join(
            affected_days.where("renew"), ["id", "day"], "left_semi"
        )
        joined_alerts = recomputed_alerts.join(
            existing_alerts.select("id", "timestamp", F.col("jump").alias("was")),
            ["id", "timestamp"],
            "full",
        )
        version = F.lit(self._changes.log.latest().number + 1).cast("long")
        self._changes.merge(
            joined_alerts.where(~F.col("jump").eqNullSafe(F.col("was"))).withColumn(
                "version", version
            )
        )


def _get_affected_days(changed_assets: DataFrame) -> DataFrame:
    """Return ``id, day, renew`` for each changed day and the nearest priced day on either side.

    Alerts are recomputed for the changed day and the next priced day; the previous one is only read.
    """
    changed_day = F.col("changed_day")
    previous_day = F.array_max(F.filter("days", lambda day: day < changed_day))
    next_day = F.array_min(F.filter("days", lambda day: day > changed_day))
    day_structs = [
        F.struct(day.alias("day"), F.lit(recompute).alias("renew"))
        for day, recompute in (
            (previous_day, False),
            (changed_day, True),
            (next_day, True),
        )
    ]
    return (
        changed_assets.withColumn("changed_day", F.explode("changed_days"))
        .select("id", F.inline(F.array(*day_structs)))
        .where(F.col("day").isNotNull())
        .groupBy("id", "day")
        .agg(F.bool_or("renew").alias("renew"))
    )


def _clear_partitions(table: Table, days: list[str] | None) -> None:
    if days != []:
        table.replace(table.read([]), days, basis=table.basis())


def _get_latest_alerts(changes: DataFrame) -> DataFrame:
    aggregations = F.max("version").alias("version"), F.max_by("jump", "version").alias(
        "jump"
    )
    return changes.groupBy("id", "timestamp").agg(*aggregations)


def _get_latest_priced_days(lists: DataFrame) -> DataFrame:
    return lists.groupBy("id").agg(
        F.max("version").alias("version"), F.max_by("days", "version").alias("days")
    )


def _merge_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars into one per asset and hour, breaking timestamp ties by the highest price."""
    opening = F.min(F.struct("opened_at", (-F.col("open")).alias("negated")))
    closing = F.max(F.struct("closed_at", "close"))
    return bars.groupBy("id", "hour_start").agg(
        (-opening["negated"]).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        closing["close"].alias("close"),
        opening["opened_at"].alias("opened_at"),
        closing["closed_at"].alias("closed_at"),
    )

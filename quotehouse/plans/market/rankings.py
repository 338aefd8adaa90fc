"""Asset rankings, top movers and rank changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.clock import utc_date, utc_month_start
from quotehouse.functions.measures import is_finite, rank_tier
from quotehouse.operators.selection import first_per_key, top_per_key
from quotehouse.plans.series import (
    asset_days,
    get_collected_days,
    get_daily_closes,
    latest_rank,
    with_returns,
)


def get_daily_top_assets(quotes: DataFrame, size: int = 10) -> DataFrame:
    """Return each day's top-ranked assets with their closing quotes."""
    dated_quotes = quotes.select(
        utc_date().alias("day"), "id", "rank", "symbol", "timestamp", "priceusd"
    )
    closing_quotes = first_per_key(
        dated_quotes,
        ["day", "id"],
        ["timestamp desc", "rank", "priceusd desc nulls last", "symbol"],
    )
    top_assets = top_per_key(closing_quotes, ["day"], ["rank", "id"], size)
    return top_assets.select(
        "day", "place", "id", "rank", "symbol", "timestamp", "priceusd"
    )


def get_top_movers(quotes: DataFrame, size: int = 10) -> DataFrame:
    """Return each day's top gainers and losers relative to the previous calendar day."""
    change = F.col("change")
    price_changes = (
        with_returns(get_daily_closes(quotes))
        .withColumn("change", F.col("growth") - 1)
        .where(change != 0)
        .withColumns(
            {
                "side": F.when(change > 0, "gainer").otherwise("loser"),
                "size": F.abs(change),
            }
        )
    )
    movers = top_per_key(price_changes, ["day", "side"], ["size desc", "id"], size)
    return movers.select("day", "side", "place", "id", "close", "change")


def detect_listing_changes(quotes: DataFrame) -> DataFrame:
    """Return the assets that entered, left or changed rank since the previous collected day."""
    ranks = quotes.groupBy("id", utc_date().alias("day")).agg(
        latest_rank().alias("rank")
    )
    was_listed = F.lag("day").over(asset_days()) == F.col("previous_day")
    stays_listed = F.lead("day").over(asset_days()).eqNullSafe(F.col("next_day"))
    daily_listings = ranks.join(get_collected_days(ranks), "day").withColumns(
        {
            "old_rank": F.when(was_listed, F.lag("rank").over(asset_days())),
            "leaves": ~stays_listed,
        }
    )

    # Each row yields up to two events: an entry or rank change on its day, and an exit on the next collected day.
    old_rank, rank = F.col("old_rank"), F.col("rank")
    change_type = F.when(old_rank.isNull(), "entered").when(old_rank != rank, "moved")
    events = F.array(
        F.struct(
            "day",
            "previous_day",
            change_type.alias("change"),
            "old_rank",
            rank.alias("new_rank"),
        ),
        F.struct(
            F.col("next_day").alias("day"),
            F.col("day").alias("previous_day"),
            F.when(F.col("leaves"), "left").alias("change"),
            rank.alias("old_rank"),
            F.lit(None).cast("int").alias("new_rank"),
        ),
    )
    return (
        daily_listings.select("id", F.inline(events))
        .where(F.col("change").isNotNull() & F.col("previous_day").isNotNull())
        .select("day", "id", "previous_day", "change", "old_rank", "new_rank")
    )


def count_tier_transitions(quotes: DataFrame) -> DataFrame:
    """Count the assets in each month-over-month transition between rank tiers."""
    month = F.col("month")
    tier = F.col("tier")
    absent = F.lit("absent")
    asset_window = Window.partitionBy("id").orderBy("month")
    was_listed = F.lag("month").over(asset_window) == F.add_months(month, -1)
    stays_listed = F.lead("month").over(asset_window).eqNullSafe(F.add_months(month, 1))
    monthly_tiers = (
        quotes.groupBy("id", utc_month_start().alias("month"))
        .agg(rank_tier(latest_rank()).alias("tier"))
        .withColumns(
            {
                "before": F.when(was_listed, F.lag(tier).over(asset_window)),
                "leaves": ~stays_listed,
            }
        )
    )
    transition = F.struct(
        month, F.coalesce("before", absent).alias("from_tier"), tier.alias("to_tier")
    )
    exit_transition = F.struct(
        F.add_months(month, 1).alias("month"),
        tier.alias("from_tier"),
        absent.alias("to_tier"),
    )
    first_month, last_month = (
        quotes.agg(utc_month_start(agg_fn("timestamp"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    return (
        monthly_tiers.select(
            F.inline(F.array(transition, F.when(F.col("leaves"), exit_transition)))
        )
        .where((month > first_month) & (month <= last_month))
        .groupBy("month", "from_tier", "to_tier")
        .agg(F.count("*").alias("assets"))
    )


def rollup_volume_by_tier(quotes: DataFrame) -> DataFrame:
    """Sum traded volume by month and tier with subtotals, using the last valid 24-hour volume per asset and day."""
    volume = F.col("volumeusd24hr")
    valid_quotes = quotes.where(is_finite(volume) & (volume >= 0)).withColumn(
        "day", utc_date()
    )
    closing_quotes = first_per_key(
        valid_quotes, ["id", "day"], ["timestamp desc", "volumeusd24hr desc", "rank"]
    )
    # Pre-aggregate per asset to reduce the number of rows the cube expands.
    asset_volumes = closing_quotes.groupBy(
        "id",
        F.substring(F.col("day").cast("string"), 1, len("yyyy-MM")).alias("month"),
        rank_tier().alias("tier"),
    ).agg(F.count("*").alias("days"), F.sum(volume).alias("volume"))
    return (
        asset_volumes.cube("month", "tier")
        .agg(
            F.sum("days").alias("asset_days"),
            F.count_distinct("id").alias("assets"),
            F.sum("volume").alias("volume_usd"),
        )
        .where(F.col("assets") > 0)
        .fillna("all", ["month", "tier"])
    )

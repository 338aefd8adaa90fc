"""Market-wide indexes and concentration metrics based on market cap.

After the daily top-N selection, each DataFrame has a bounded number of rows per calendar day,
which limits the size of its windows and broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.operators.selection import top_per_key
from quotehouse.plans.series import get_daily_market_caps, compute_daily_returns

INDEX_SIZE = 100
BASE_LEVEL = 1000.0


def get_top_caps_per_day(caps: DataFrame, size: int) -> DataFrame:
    return top_per_key(caps, ["day"], ["cap desc", "id"], size)


def compute_market_dominance(quotes: DataFrame) -> DataFrame:
    """Compute the daily total market cap, the shares of the largest and top ten assets, and the Herfindahl index."""
    caps = get_daily_market_caps(quotes)
    cap = F.col("cap")
    total_cap = F.col("total_cap")
    leaders = (
        get_top_caps_per_day(caps, 10)
        .groupBy("day")
        .agg(
            F.min_by("id", "place").alias("leader_id"),
            F.max(cap).alias("leader_cap"),
            F.sum(cap).alias("top_ten_cap"),
        )
    )
    # Normalize by the largest cap before squaring, so that finite caps cannot overflow.
    daily_totals = (
        caps.join(F.broadcast(leaders), "day")
        .groupBy(*leaders.columns)
        .agg(
            F.count("*").alias("assets"),
            F.sum(cap).alias("total_cap"),
            F.sum((cap / F.col("leader_cap")) ** 2).alias("relative_squares"),
        )
    )
    leader_share = F.col("leader_cap") / total_cap
    return daily_totals.select(
        "day",
        "assets",
        "total_cap",
        "leader_id",
        leader_share.alias("leader_share"),
        (F.col("top_ten_cap") / total_cap).alias("top_ten_share"),
        (F.col("relative_squares") * leader_share**2).alias("concentration"),
    )


def compute_index_levels(quotes: DataFrame, size: int = INDEX_SIZE) -> DataFrame:
    """Compute a cap-weighted index of the largest assets, rebalanced daily using the previous day's market caps."""
    constituents = get_top_caps_per_day(get_daily_market_caps(quotes), size).select(
        "id", F.date_add("day", 1).alias("day"), "cap"
    )
    constituent_quotes = quotes.join(
        F.broadcast(constituents.select("id").distinct()), "id", "left_semi"
    )
    daily_growth = (
        compute_daily_returns(constituent_quotes)
        .join(F.broadcast(constituents), ["id", "day"])
        .groupBy("day")
        .agg(
            F.count("*").cast("int").alias("members"),
            (F.sum(F.col("cap") * F.col("growth")) / F.sum("cap")).alias("growth"),
        )
    )
    return daily_growth.withColumn(
        "level", BASE_LEVEL * F.product("growth").over(Window.orderBy("day"))
    )


def compute_capped_weights(
    quotes: DataFrame, size: int = INDEX_SIZE, max_weight: float = 0.1
) -> DataFrame:
    """Compute market cap weights capped at ``max_weight``, redistributing the excess proportionally.

    The redistribution has a closed form. If the ``k`` largest assets were fixed at ``max_weight``, the
    rest would be scaled by ``(1 - k * max_weight) / sum(remaining caps)``. The total weight is the
    minimum of these linear cases, so the scale that makes it 1 is the maximum over ``k``.
    """
    cap = F.col("cap")
    day_window = Window.partitionBy("day")
    remaining_cap = F.sum(cap).over(day_window.orderBy(F.desc("place")))
    constituent_count = F.count("*").over(day_window)
    return (
        get_top_caps_per_day(get_daily_market_caps(quotes), size)
        .withColumn("scale", (1 - (F.col("place") - 1) * max_weight) / remaining_cap)
        .select(
            "day",
            "id",
            (cap / F.sum(cap).over(day_window)).alias("raw_weight"),
            F.when(constituent_count * max_weight <= 1, 1 / constituent_count)
            .otherwise(
                F.least(F.lit(max_weight), F.max("scale").over(day_window) * cap)
            )
            .alias("weight"),
        )
    )

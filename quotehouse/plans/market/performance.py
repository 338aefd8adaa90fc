"""Return and risk metrics computed from daily closing prices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.measures import is_positive, has_multiple_values
from quotehouse.plans.series import (
    MIN_RETURNS,
    asset_days,
    get_daily_closes,
    compute_daily_returns,
    lag_by_days,
    with_returns,
)

DAYS_PER_YEAR = 365


def compute_period_returns(
    quotes: DataFrame, periods: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Compute ``return_<days>d`` for each period, relative to the close exactly that many calendar days earlier."""
    return_columns = {
        f"return_{days}d": F.col("close") / lag_by_days("close", days) - 1
        for days in periods
    }
    return get_daily_closes(quotes).withColumns(return_columns)


def compute_rolling_statistics(quotes: DataFrame) -> DataFrame:
    """Compute moving averages of the close over 7 and 30 calendar days, and annualised 30-day volatility."""
    window_7d = asset_days(-6)
    window_30d = asset_days(-29)
    return with_returns(get_daily_closes(quotes)).select(
        "id",
        "day",
        F.avg("close").over(window_7d).alias("mean_7d"),
        F.avg("close").over(window_30d).alias("mean_30d"),
        F.count("log_return").over(window_30d).cast("int").alias("returns_30d"),
        (F.stddev_samp("log_return").over(window_30d) * math.sqrt(DAYS_PER_YEAR)).alias(
            "volatility_30d"
        ),
    )


def backtest_momentum(
    quotes: DataFrame, lookbacks: tuple[int, ...] = (7, 14, 28)
) -> DataFrame:
    """Backtest holding an asset whenever its previous close exceeds the close ``lookback`` days before that.

    A day is tested only if it has a plausible return and the lookback close exists. Strategy growth is reported
    alongside a buy-and-hold baseline over all tested days. All lookbacks share one shuffle by asset.
    """
    signals = [
        F.struct(
            F.lit(days).alias("lookback"),
            (lag_by_days("close") > lag_by_days("close", days + 1)).alias("held"),
        )
        for days in lookbacks
    ]
    daily_signals = with_returns(get_daily_closes(quotes)).select(
        "id", "day", "log_return", F.array(*signals).alias("signals")
    )
    tested_days = daily_signals.select(
        "id", "day", "log_return", F.inline("signals")
    ).dropna(subset=["log_return", "held"])
    is_held = F.col("held")
    was_held = F.lag(is_held, 1, False).over(
        Window.partitionBy("id", "lookback").orderBy("day")
    )
    return (
        tested_days.withColumn("entered", is_held & ~was_held)
        .groupBy("id", "lookback")
        .agg(
            F.count("*").cast("int").alias("tested_days"),
            F.count_if(is_held).cast("int").alias("held_days"),
            F.count_if("entered").cast("int").alias("entries"),
            F.exp(F.sum(F.when(is_held, F.col("log_return")).otherwise(0.0))).alias(
                "strategy_growth"
            ),
            F.exp(F.sum("log_return")).alias("baseline_growth"),
        )
    )


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown with its peak, trough and recovery dates."""
    close = F.col("close")
    day = F.col("day")
    worst_drawdown = F.col("worst")
    running_peak = F.min(F.struct((-close).alias("negated"), day)).over(asset_days())
    drawdown = F.struct(
        (close / -F.col("peak.negated") - 1).alias("change"),
        day.alias("trough_day"),
        F.col("peak.day").alias("peak_day"),
        (-F.col("peak.negated")).alias("peak_close"),
    )
    closes = (
        get_daily_closes(quotes)
        .withColumn("peak", running_peak)
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("id")))
    )
    is_recovered = (day > worst_drawdown["trough_day"]) & (
        close >= worst_drawdown["peak_close"]
    )
    asset_drawdowns = closes.groupBy("id").agg(
        F.any_value(worst_drawdown).alias("worst"),
        F.min(F.when(is_recovered, day)).alias("recovery_day"),
    )
    has_drawdown = worst_drawdown["change"] < 0
    return asset_drawdowns.select(
        "id",
        F.abs(worst_drawdown["change"]).alias("max_drawdown"),
        F.when(has_drawdown, worst_drawdown["peak_day"]).alias("peak_day"),
        F.when(has_drawdown, worst_drawdown["trough_day"]).alias("trough_day"),
        F.when(has_drawdown, F.col("recovery_day")).alias("recovery_day"),
    )


def compute_betas(quotes: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each asset's log return on the equal-weighted market return."""
    returns = compute_daily_returns(quotes)
    # Small enough to broadcast: one row per calendar day.
    market_returns = F.broadcast(
        returns.groupBy("day").agg(F.avg("log_return").alias("market"))
    )
    return (
        returns.join(market_returns, "day")
        .groupBy("id")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.when(
                has_multiple_values("market"), F.regr_slope("log_return", "market")
            ).alias("beta"),
            F.when(
                has_multiple_values("market"), F.regr_intercept("log_return", "market")
            ).alias("alpha"),
            (_safe_corr("log_return", "market") ** 2).alias("r_squared"),
        )
        .where(F.col("days") >= MIN_RETURNS)
    )


def compute_correlations(quotes: DataFrame, size: int = 100) -> DataFrame:
    """Compute pairwise return correlations for the top ``size`` assets by peak market cap.

    Both the broadcast and the number of pairs are bounded by ``size``.
    """
    peak_caps = (
        quotes.where(is_positive("marketcapusd"))
        .groupBy("id")
        .agg(F.max("marketcapusd").alias("cap"))
    )
    top_assets = peak_caps.orderBy(F.desc("cap"), "id").limit(size).select("id")
    returns = compute_daily_returns(
        quotes.join(F.broadcast(top_assets), "id", "left_semi")
    )
    returns_a, returns_b = (
        returns.select(
            "day",
            F.col("id").alias(f"id_{side}"),
            F.col("log_return").alias(f"return_{side}"),
        )
        for side in "ab"
    )
    return (
        returns_a.join(returns_b, "day")
        .where(F.col("id_a") < F.col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(
            F.count("*").cast("int").alias("common_days"),
            _safe_corr("return_a", "return_b").alias("correlation"),
        )
        .where(F.col("common_days") >= MIN_RETURNS)
    )


def _safe_corr(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is null for a constant column, where ``corr`` raises in ANSI mode."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )

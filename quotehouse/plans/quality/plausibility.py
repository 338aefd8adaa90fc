"""Plausibility checks for quotes: internal consistency, adjacent quotes and market-wide ranks."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions import clock
from quotehouse.functions.measures import finite_or_null, is_finite, is_positive
from quotehouse.operators import timeline
from quotehouse.operators.numbering import with_rank
from quotehouse.operators.selection import first_per_key
from quotehouse.plans.series import get_valid_prices

CAP_TOLERANCE = 0.05


def find_rule_violations(quotes: DataFrame) -> DataFrame:
    """Count the rows with invalid or inconsistent measures per timestamp, asset and rule."""
    price = F.col("priceusd")
    volume = F.col("volumeusd24hr")
    market_cap = F.col("marketcapusd")
    supply = F.col("supply")
    max_supply = F.col("maxsupply")

    def build_rule(name: str, is_violated: Column, *inputs: Column) -> Column:
        return F.when(reduce(and_, map(is_finite, inputs), is_violated), name)

    has_cap_mismatch = (
        (price > 0)
        & (supply > 0)
        & (F.abs(market_cap - price * supply) > CAP_TOLERANCE * (price * supply))
    )
    rules = F.array(
        build_rule("price_not_positive", price <= 0, price),
        build_rule("negative_volume", volume < 0, volume),
        build_rule(
            "supply_above_max",
            (max_supply > 0) & (supply > max_supply),
            supply,
            max_supply,
        ),
        build_rule("cap_mismatch", has_cap_mismatch, price, supply, market_cap),
    )
    return (
        quotes.select("timestamp", "id", F.explode(rules).alias("rule"))
        .where(F.col("rule").isNotNull())
        .groupBy("timestamp", "id", "rule")
        .agg(F.count("*").alias("rows_failing"))
    )


def find_stale_price_runs(
    quotes: DataFrame,
    min_quotes: int = 3,
    min_duration: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Find the periods in which the feed reported an unchanged price for an asset."""
    runs = timeline.find_constant_runs(
        get_valid_prices(quotes),
        ["id"],
        "timestamp",
        "priceusd",
        timeline.long_series(quotes),
    )
    meets_min_duration = F.col("run_end") - F.col(
        "run_start"
    ) >= clock.interval_literal(min_duration)
    return runs.where(meets_min_duration & (F.col("run_rows") >= min_quotes)).select(
        "id", "run_start", "run_end", "priceusd", F.col("run_rows").alias("quotes")
    )


def detect_price_spikes(
    quotes: DataFrame, half_window: int = 3, factor: float = 10.0
) -> DataFrame:
    """Find prices more than ``factor`` times above or below their centred rolling median.

    The window covers the price itself and ``half_window`` prices on each side.
    """
    price = F.col("priceusd")
    median = F.col("local_median")
    offsets = {
        f"price_{i}": i - half_window
        for i in range(2 * half_window + 1)
        if i != half_window
    }
    hot_keys = timeline.long_series(quotes)
    with_neighbours = timeline.with_lag_lead(
        get_valid_prices(quotes), ["id"], "timestamp", price, offsets, hot_keys
    )

    # Sort descending so that the nulls from missing neighbours come last.
    window_prices = F.col("nearby")
    price_count = F.col("count")
    middle_values = [
        F.get(window_prices, F.shiftright(price_count - shift, 1)) for shift in (0, 1)
    ]
    min_price = F.least(price, *offsets)
    max_price = F.greatest(price, *offsets)
    return (
        with_neighbours.where(
            (price > factor * min_price) | (price < max_price / factor)
        )
        .withColumn("nearby", F.sort_array(F.array(price, *offsets), asc=False))
        .withColumn(
            "count", sum(F.col(name).isNotNull().cast("int") for name in offsets) + 1
        )
        .withColumn(
            "local_median",
            F.when(price_count % 2 == 1, middle_values[0]).otherwise(
                (middle_values[0] + middle_values[1]) / 2
            ),
        )
        .where(
            (price_count >= 3) & ((price > factor * median) | (price < median / factor))
        )
        .select(
            "id",
            "timestamp",
            "priceusd",
            "local_median",
            (price / median).alias("ratio"),
        )
    )


def audit_reported_ranks(quotes: DataFrame) -> DataFrame:
    """Compare each asset's reported rank with the rank computed from that day's closing market cap."""
    valid_caps = quotes.where(is_positive("marketcapusd")).withColumn(
        "day", clock.utc_date()
    )
    closing_quotes = first_per_key(
        valid_caps, ["day", "id"], ["timestamp desc", "marketcapusd desc", "rank"]
    )
    reported = closing_quotes.select(
        "day", "id", "marketcapusd", F.col("rank").alias("reported_rank")
    )
    ranked = with_rank(reported, ["day"], "marketcapusd", "computed_rank")
    return ranked.select(
        *reported.columns,
        "computed_rank",
        (F.col("reported_rank") - F.col("computed_rank")).alias("rank_gap"),
    )


def audit_reported_changes(
    quotes: DataFrame, max_difference: float = 10.0
) -> DataFrame:
    """Find quotes whose reported 24-hour change disagrees with the price stored 23 to 25 hours earlier."""
    max_price_quote = F.max(
        F.struct("priceusd", finite_or_null("changepercent24hr").alias("reported"))
    )
    prices = (
        quotes.where(is_positive("priceusd"))
        .groupBy("id", "timestamp")
        .agg(max_price_quote.alias("best"))
    )
    reported_changes = prices.select("id", "timestamp", "best.*").where(
        F.col("reported").isNotNull()
    )
    base_prices = prices.select(
        "id", F.col("timestamp").alias("base_at"), F.col("best.priceusd").alias("base")
    )
    reported_changes = reported_changes.withColumn(
        "latest_base", F.col("timestamp") - clock.interval_literal(timedelta(hours=23))
    )
    hot_keys = timeline.long_series(quotes)
    joined = timeline.asof_join(
        reported_changes,
        base_prices,
        ["id"],
        "latest_base",
        "base_at",
        timedelta(hours=2),
        hot_keys,
    )
    observed_change = 100 * (F.col("priceusd") / F.col("base") - 1)
    return joined.select(
        "id", "timestamp", "base_at", "reported", observed_change.alias("observed")
    ).where(F.abs(F.col("observed") - F.col("reported")) > max_difference)

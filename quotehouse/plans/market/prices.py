"""Price series per asset."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse import schemas
from quotehouse.functions import clock
from quotehouse.functions.measures import is_positive, positive
from quotehouse.operators import timeline
from quotehouse.operators.selection import first_per_key
from quotehouse.plans.series import (
    asset_days,
    get_daily_closes,
    max_quote_date,
    latest_positive,
    get_valid_prices,
)
from quotehouse.sources.scratch import materialize

ONE_DAY = timedelta(days=1)


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each asset's latest full row, with its age in days relative to the table's latest quote date."""
    tiebreakers = [name for name in schemas.FEED_FIELDS if name != "id"]
    latest = first_per_key(
        quotes, ["id"], ["timestamp desc", "index desc", *tiebreakers]
    )
    return latest.withColumn(
        "age_days", F.datediff(max_quote_date(quotes), clock.utc_date())
    )


def compute_daily_bars(quotes: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per asset and day."""
    return (
        get_valid_prices(quotes)
        .groupBy("id", clock.utc_date().alias("day"))
        .agg(
            F.min_by("priceusd", "timestamp").alias("open"),
            F.max("priceusd").alias("high"),
            F.min("priceusd").alias("low"),
            F.max_by("priceusd", "timestamp").alias("close"),
            F.count("*").alias("quotes"),
        )
    )


def forward_fill_closes(quotes: DataFrame) -> DataFrame:
    """Forward-fill missing daily closes between each asset's first and last close."""
    days_to_next_close = F.coalesce(
        F.datediff(F.lead("day").over(asset_days()), "day"), F.lit(1)
    )
    return (
        get_daily_closes(quotes)
        .withColumn("lasts", days_to_next_close)
        .withColumn("days_carried", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .select(
            "id",
            F.date_add("day", "days_carried").alias("day"),
            "close",
            "days_carried",
        )
    )


def compute_time_weighted_prices(quotes: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP). Each price applies until the next, for at most one day."""
    start = F.col("timestamp")
    long_series = timeline.long_series(quotes)
    prices = timeline.with_lag_lead(
        get_valid_prices(quotes),
        ["id"],
        "timestamp",
        start,
        {"next_at": 1},
        long_series,
    )
    end = F.least("next_at", start + clock.interval_literal(ONE_DAY))
    next_midnight = F.date_add(clock.utc_date(), 1).cast("timestamp_ntz")
    day_segments = F.array(
        F.struct(
            clock.utc_date().alias("day"),
            (F.least(end, next_midnight) - start).alias("held"),
        ),
        F.struct(
            clock.utc_date(next_midnight).alias("day"),
            (end - next_midnight).alias("held"),
        ),
    )
    price_durations = prices.select("id", "priceusd", F.inline(day_segments)).where(
        clock.seconds(F.col("held")) > 0
    )
    covered_seconds = clock.seconds(F.sum("held"))
    return price_durations.groupBy("id", "day").agg(
        (
            F.sum(F.col("priceusd") * clock.seconds(F.col("held"))) / covered_seconds
        ).alias("average_price"),
        covered_seconds.alias("covered_seconds"),
    )


def compute_close_emas(
    quotes: DataFrame, spans: tuple[int, ...] = (12, 26)
) -> DataFrame:
    """Compute exponential moving averages of the close over the full history, as ``ema_<span>`` columns.

    The EMA is recursive, which window functions cannot express. Each asset's closes (at most one
    per calendar day) are instead collected into an array and folded with ``aggregate``.
    """
    closes = F.col("days.close")

    def build_ema(span: int) -> Column:
        alpha = 2 / (span + 1)
        return F.aggregate(
            F.slice(closes, 2, F.size(closes)),
            F.slice(closes, 1, 1),
            lambda acc, close: F.concat(
                acc, F.array(alpha * close + (1 - alpha) * F.element_at(acc, -1))
            ),
        ).alias(f"ema_{span}")

    sorted_closes = F.sort_array(F.collect_list(F.struct("day", "close")))
    asset_series = (
        get_daily_closes(quotes)
        .repartition("id")
        .groupBy("id")
        .agg(sorted_closes.alias("days"))
        .select(
            "id",
            F.col("days.day").alias("day"),
            closes.alias("close"),
            *map(build_ema, spans),
        )
    )
    return asset_series.select("id", F.inline(F.arrays_zip(*asset_series.columns[1:])))


def compute_cross_rates(quotes: DataFrame) -> DataFrame:
    """Convert other assets' prices to units of the most-quoted asset, using an as-of join with a one-day tolerance."""
    quote_counts = quotes.groupBy("id").count()
    most_quoted = quote_counts.orderBy(F.desc("count"), "id").first()
    base_id = F.lit(most_quoted and most_quoted["id"])
    prices = materialize(get_valid_prices(quotes))
    base_prices = prices.where(F.col("id") == base_id).select(
        F.col("timestamp").alias("base_at"), F.col("priceusd").alias("base_price")
    )
    joined = timeline.asof_lookup(
        prices.where(F.col("id") != base_id),
        base_prices,
        [],
        "timestamp",
        "base_at",
        ONE_DAY,
    )
    rate = F.col("priceusd") / F.col("base_price")
    return joined.select("id", "timestamp", "priceusd", "base_at", rate.alias("rate"))


def compute_monthly_supply_growth(quotes: DataFrame) -> DataFrame:
    """Compute each asset's monthly supply growth and the issued share of its maximum supply."""
    earliest_supply = F.min(
        F.when(
            is_positive("supply"),
            F.struct("timestamp", (-F.col("supply")).alias("negated")),
        )
    )
    monthly_supply = quotes.groupBy("id", clock.utc_month_start().alias("month")).agg(
        (-earliest_supply["negated"]).alias("first_supply"),
        latest_positive("supply").alias("last_supply"),
        F.max(positive("maxsupply")).alias("limit"),
    )
    last_supply = F.col("last_supply")
    return (
        monthly_supply.where(last_supply.isNotNull())
        .withColumns(
            {
                "growth": last_supply / F.col("first_supply") - 1,
                "issued_share": last_supply / F.col("limit"),
            }
        )
        .drop("limit")
    )

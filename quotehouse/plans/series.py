"""Cleaned time series shared by the quality checks, market reports and models.

Each is a single aggregation of the raw quotes, so duplicate loads and heavily polled assets are
partially aggregated before the shuffle. A daily series has at most one row per asset and day,
which makes it safe to partition a window by asset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotehouse.functions.clock import utc_date
from quotehouse.functions.measures import is_positive

# A larger absolute daily log return is treated as a data error, such as a price off by a factor of 100.
MAX_LOG_RETURN = 1.0
MIN_RETURNS = 20


def get_valid_prices(quotes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``id, timestamp, priceusd`` for finite positive prices, keeping the highest among duplicates.

    The ``extra_cols`` must be functionally dependent on the asset and timestamp.
    """
    valid_quotes = quotes.where(is_positive("priceusd"))
    return valid_quotes.groupBy("id", "timestamp", *extra_cols).agg(
        F.max("priceusd").alias("priceusd")
    )


def latest_positive(measure: str) -> Column:
    """Aggregate to the latest finite, positive value of a measure, taking the highest on ties."""
    return F.max(F.when(is_positive(measure), F.struct("timestamp", measure)))[measure]


def latest_rank() -> Column:
    """Aggregate to the rank in the latest row, taking the lowest on ties."""
    latest = F.max(
        F.struct("timestamp", (-F.col("rank").cast("bigint")).alias("standing"), "rank")
    )
    return latest["rank"]


def get_daily_last_value(quotes: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Return ``id, day`` and the day's last finite, positive value of a measure, omitting days with none."""
    valid_quotes = quotes.where(is_positive(measure))
    return valid_quotes.groupBy("id", utc_date().alias("day")).agg(
        latest_positive(measure).alias(output_col)
    )


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    return get_daily_last_value(quotes, "priceusd", "close")


def get_daily_market_caps(quotes: DataFrame) -> DataFrame:
    return get_daily_last_value(quotes, "marketcapusd", "cap")


def asset_days(start: int | None = None, end: int = 0) -> WindowSpec:
    """Return a window partitioned by asset and ordered by day.

    If ``start`` is given, the frame spans ``start`` to ``end`` calendar days relative to the current row.
    """
    window = Window.partitionBy("id").orderBy(F.unix_date("day"))
    return window if start is None else window.rangeBetween(start, end)


def lag_by_days(col_name: str, days: int = 1) -> Column:
    """Return the asset's value exactly ``days`` calendar days earlier, or null if that day has none."""
    return F.max(col_name).over(asset_days(-days, -days))


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``growth`` since the previous calendar day, and its ``log_return`` if plausible."""
    with_growth = closes.withColumn("growth", F.col("close") / lag_by_days("close"))
    log_return = F.log("growth")
    return with_growth.withColumn(
        "log_return", F.when(F.abs(log_return) <= MAX_LOG_RETURN, log_return)
    )


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Return ``id, day, close, growth, log_return`` for the days with a plausible return."""
    return with_returns(get_daily_closes(quotes)).where(F.col("log_return").isNotNull())


def max_quote_date(quotes: DataFrame) -> Column:
    """Return the latest quote date as a scalar subquery."""
    return quotes.agg(F.max(utc_date())).scalar()


def get_collected_days(daily: DataFrame) -> DataFrame:
    """Return the distinct days that have data, with their ``ordinal``, ``previous_day`` and ``next_day``.

    There is at most one row per calendar day, so the unpartitioned window and the broadcast are safe.
    """
    day_window = Window.orderBy("day")
    return F.broadcast(
        daily.select("day")
        .distinct()
        .withColumns(
            {
                "ordinal": F.row_number().over(day_window),
                "previous_day": F.lag("day").over(day_window),
                "next_day": F.lead("day").over(day_window),
            }
        )
    )

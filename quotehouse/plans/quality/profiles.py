"""Data profiling summaries for detecting bad loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse import schedule, schemas
from quotehouse.functions import parsing
from quotehouse.functions.clock import utc_date
from quotehouse.functions.measures import (
    finite_or_null,
    is_finite,
    is_positive,
    has_multiple_values,
)
from quotehouse.plans.series import asset_days, get_collected_days

RANKS_PER_TASK = 65_536


def count_cast_failures(staged: DataFrame) -> DataFrame:
    """Count the missing, valid, silently truncated and unparseable values in each typed column."""
    cast_statuses = {
        "timestamp": _classify_cast("timestamp", parsing.parse_timestamp("timestamp")),
        "rank": _classify_cast(
            "rank", parsing.parse_integer("rank"), parsing.parse_whole_part("rank")
        ),
        **{
            name: _classify_cast(name, parsing.parse_double(name))
            for name in schemas.MEASURES
        },
    }

    def summarise_column(col_name: str) -> Column:
        counts = [
            F.count_if(F.col(col_name) == status).alias(status)
            for status in ("missing", "valid", "truncated", "failed")
        ]
        first_failed = F.min(F.when(F.col(col_name) == "failed", F.col("record_id")))
        return F.struct(
            F.lit(col_name).alias("column_name"),
            *counts,
            first_failed.alias("first_failed_record"),
        )

    summaries = staged.withColumns(cast_statuses).agg(
        F.array(*map(summarise_column, cast_statuses)).alias("columns")
    )
    return summaries.select(F.inline("columns"))


def profile_measures(quotes: DataFrame) -> DataFrame:
    """Return value counts by category and the finite min and max for each day and measure."""

    def profile_column(col_name: str) -> Column:
        value = F.col(col_name)
        return F.struct(
            F.lit(col_name).alias("measure"),
            F.count_if(value.isNull()).alias("nulls"),
            F.count_if(F.isnan(value)).alias("nans"),
            F.count_if(~is_finite(value) & ~F.isnan(value)).alias("infinite"),
            F.count_if(is_positive(-value)).alias("negative"),
            F.count_if(value == 0).alias("zeros"),
            F.count_if(is_positive(value)).alias("positive"),
            F.min(finite_or_null(value)).alias("min_value"),
            F.max(finite_or_null(value)).alias("max_value"),
        )

    per_day = quotes.groupBy(utc_date().alias("day")).agg(
        F.array(*map(profile_column, schemas.MEASURES)).alias("measures")
    )
    return per_day.select("day", F.inline("measures"))


def audit_snapshots(quotes: DataFrame) -> DataFrame:
    """Count the assets with duplicate rows or conflicting prices in each snapshot."""
    per_asset = quotes.groupBy("timestamp", "id").agg(
        F.count("*").alias("rows"),
        has_multiple_values(F.coalesce("priceusd", F.lit(float("nan")))).alias(
            "conflicts"
        ),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.bool_or(F.col("index") == 0).alias("positional"),
    )
    return per_asset.groupBy("timestamp").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("assets"),
        F.count_if(F.col("rows") > 1).alias("repeated_assets"),
        F.count_if("conflicts").alias("conflicting_assets"),
        F.min("min_rank").alias("min_rank"),
        F.max("max_rank").alias("max_rank"),
        F.bool_or("positional").alias("positional"),
    )


def find_coverage_gaps(quotes: DataFrame) -> DataFrame:
    """Find the missing date ranges within each asset's history and count the outage days in each."""
    asset_dates = quotes.select("id", utc_date().alias("day")).distinct()
    prev_day = F.lag("day").over(asset_days())
    missing_days = F.datediff("day", prev_day) - 1
    collected_days_in_gap = F.col("ordinal") - F.lag("ordinal").over(asset_days()) - 1
    return (
        asset_dates.join(get_collected_days(asset_dates), "day")
        .select(
            "id",
            F.date_add(prev_day, 1).alias("gap_start"),
            F.date_sub("day", 1).alias("gap_end"),
            missing_days.alias("missing_days"),
            (missing_days - collected_days_in_gap).alias("outage_days"),
        )
        .where(F.col("missing_days") > 0)
    )


def find_rank_gaps(quotes: DataFrame, block_size: int = RANKS_PER_TASK) -> DataFrame:
    """Find the ranges of ranks missing from each run day, up to that day's maximum rank.

    The listing is paginated by rank, so a long range indicates a lost page and where to refetch.
    Ranks are compared within blocks first, and then only the block boundaries are compared.
    """
    rank = F.col("rank")
    ranks = (
        quotes.where(rank >= 1)
        .select(
            schedule.run_day("timestamp").alias("run_day"),
            "rank",
            F.floor(rank / block_size).alias("block"),
        )
        .distinct()
    )
    block_window = Window.partitionBy("run_day", "block").orderBy("rank")
    within_block_pairs = ranks.select(
        "run_day", F.lag(rank).over(block_window).alias("before"), rank.alias("after")
    )
    block_bounds = ranks.groupBy("run_day", "block").agg(
        F.min(rank).alias("after"), F.max(rank).alias("last")
    )
    prev_block_max = F.lag("last", 1, 0).over(
        Window.partitionBy("run_day").orderBy("block")
    )
    cross_block_pairs = block_bounds.select(
        "run_day", prev_block_max.alias("before"), "after"
    )

    prev_rank = F.col("before")
    next_rank = F.col("after")
    return (
        within_block_pairs.union(cross_block_pairs)
        .where(next_rank - prev_rank > 1)
        .select(
            "run_day",
            (prev_rank + 1).alias("first_rank"),
            (next_rank - 1).alias("last_rank"),
            (next_rank - prev_rank - 1).alias("missing_ranks"),
        )
    )


def find_ticker_collisions(quotes: DataFrame) -> DataFrame:
    """Find the tickers shared by multiple assets on the same day, with the top-ranked asset for each."""
    daily_symbols = quotes.groupBy(utc_date().alias("day"), "symbol", "id").agg(
        F.min("rank").alias("rank")
    )
    tickers = daily_symbols.withColumn("ticker", F.upper(F.trim("symbol"))).where(
        F.col("ticker") != ""
    )
    top_ranked = F.min(F.struct("rank", "id"))
    return (
        tickers.groupBy("day", "ticker")
        .agg(
            F.count_distinct("id").alias("assets"),
            top_ranked["id"].alias("primary_id"),
            top_ranked["rank"].alias("primary_rank"),
        )
        .where(F.col("assets") > 1)
    )


def _classify_cast(
    col_name: str, strict_cast: Column, lenient_cast: Column | None = None
) -> Column:
    status = F.when(F.col(col_name).isNull(), "missing").when(
        strict_cast.isNotNull(), "valid"
    )
    if lenient_cast is not None:
        status = status.when(lenient_cast.isNotNull(), "truncated")
    return status.otherwise("failed")

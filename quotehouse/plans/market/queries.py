"""Entry points that run the market reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse.plans.market import indexes, performance, prices, rankings, sketches
from quotehouse.sources import datasets
from quotehouse.sources.scratch import new_scratch_path


def latest_quote_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest quote and its age in days."""
    return prices.get_latest_quotes(datasets.quotes(spark, data_dir))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily open, high, low and close prices per asset."""
    return prices.compute_daily_bars(datasets.quotes(spark, data_dir))


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily price series per asset."""
    return prices.forward_fill_closes(datasets.quotes(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily time-weighted average price, which is independent of polling frequency."""
    return prices.compute_time_weighted_prices(datasets.quotes(spark, data_dir))


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fast and slow exponential moving averages per asset and day."""
    return prices.compute_close_emas(datasets.quotes(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices in units of the most-quoted asset."""
    return prices.compute_cross_rates(datasets.quotes(spark, data_dir))


def supply_dilution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly supply growth per asset."""
    return prices.compute_monthly_supply_growth(datasets.quotes(spark, data_dir))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 7- and 30-day returns per asset and day."""
    return performance.compute_period_returns(datasets.quotes(spark, data_dir))


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages and annualised volatility per asset and day."""
    return performance.compute_rolling_statistics(datasets.quotes(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a momentum strategy on each asset against a buy-and-hold baseline."""
    return performance.backtest_momentum(datasets.quotes(spark, data_dir))


def maximum_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's maximum drawdown and recovery date."""
    return performance.compute_max_drawdowns(datasets.quotes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's beta relative to the equal-weighted market."""
    return performance.compute_betas(datasets.quotes(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the 100 largest assets."""
    return performance.compute_correlations(datasets.quotes(spark, data_dir))


def top_ten_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-ranked assets per day."""
    return rankings.get_daily_top_assets(datasets.quotes(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers per day."""
    return rankings.get_top_movers(datasets.quotes(spark, data_dir))


def daily_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that entered, left or changed rank since the previous collected day."""
    return rankings.detect_listing_changes(datasets.quotes(spark, data_dir))


def rank_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between rank tiers."""
    return rankings.count_tier_transitions(datasets.quotes(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded volume by month and rank tier, with subtotals."""
    return rankings.rollup_volume_by_tier(datasets.quotes(spark, data_dir))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total market cap and market concentration per day."""
    return indexes.compute_market_dominance(datasets.quotes(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cap-weighted index of the 100 largest assets, rebalanced daily."""
    return indexes.compute_index_levels(datasets.quotes(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily index weights capped at 10% per asset."""
    return indexes.compute_capped_weights(datasets.quotes(spark, data_dir))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate the distinct asset count over 1 and 30 days."""
    table = sketches.get_sketch_table(spark, new_scratch_path(spark, "asset_sketches"))
    table.append(sketches.build_daily_asset_sketches(datasets.quotes(spark, data_dir)))
    return sketches.estimate_active_assets(table.read())


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of the 24-hour price change."""
    return sketches.estimate_change_quantiles(datasets.quotes(spark, data_dir))


def approx_most_quoted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently quoted assets (heavy hitters) with approximate row counts."""
    return sketches.estimate_most_quoted_assets(datasets.quotes(spark, data_dir))

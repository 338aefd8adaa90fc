"""Entry points that run the models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse.plans.models import anomalies, forecasts, structure
from quotehouse.sources import datasets


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors of all daily returns."""
    return structure.common_factors(datasets.quotes(spark, data_dir))


def similar_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's five approximate nearest neighbours by return similarity."""
    return structure.look_alikes(datasets.quotes(spark, data_dir))


def asset_behaviour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into four groups by the mean and volatility of their returns."""
    return structure.behaviour_groups(datasets.quotes(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day trading volumes for the last 20 days."""
    return forecasts.forecast_volume(datasets.quotes(spark, data_dir))


def price_direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price increase for the last 20 days and the next day."""
    return forecasts.forecast_direction(datasets.quotes(spark, data_dir))


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk that an asset is delisted from the feed within three weeks."""
    return forecasts.forecast_delisting(datasets.quotes(spark, data_dir))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and its main cause for each quote in the last week."""
    return anomalies.score_quotes(datasets.quotes(spark, data_dir))

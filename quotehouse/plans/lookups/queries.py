"""Entry points that run the lookup queries against a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.plans.lookups import bulk, single, stored
from quotehouse.sources import datasets

# (measure column, search text) pairs. Most would break a query built by string concatenation.
NAME_SEARCHES = (
    ("priceusd", "%"),
    ("volumeusd24hr", "'"),
    ("supply", "_"),
    ("marketcapusd", "Token"),
    ("priceusd", "' OR '1'='1"),
)


def query_filter_sort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 worst 24-hour changes among the top 100 ranks, numbered in sort order."""
    return single.get_top_losers(datasets.quotes(spark, data_dir))


def bound_parameter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized name search with five column and search text bindings, and union the results."""
    quotes = datasets.quotes(spark, data_dir)
    results = [
        single.search_names(quotes, search_text, measure).select(
            F.lit(binding).alias("binding"), "*"
        )
        for binding, (measure, search_text) in enumerate(NAME_SEARCHES, start=1)
    ]
    return reduce(DataFrame.unionByName, results)


def bulk_quote_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of lookups, each specifying an asset, time range, sort order and limit."""
    return bulk.answer_lookups(
        datasets.lookups(spark, data_dir), datasets.quotes(spark, data_dir)
    )


def price_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price of each lookup's asset as of the requested time."""
    return bulk.get_prices_as_of(
        datasets.lookups(spark, data_dir), datasets.quotes(spark, data_dir)
    )


def asset_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of each requested asset from a table copy whose files are sorted by asset."""
    return stored.get_asset_histories(
        datasets.lookups(spark, data_dir), datasets.copy_quotes_table(spark, data_dir)
    )

"""Reconcile landed feed responses with the stored quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.measures import positive
from quotehouse.plans.feed.fields import extract_landed_prices


def reconcile(responses: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the ``state`` of each ``(timestamp, id)`` key from the first response through the last stored row.

    Both sides are unioned and aggregated once, which combines duplicates before the shuffle and
    avoids a join. Bodies outside the time range aren't parsed.
    """
    start = responses.agg(F.min("fetched_at")).scalar()
    end = quotes.agg(F.max("timestamp")).scalar()
    landed = extract_landed_prices(responses.where(F.col("fetched_at") <= end)).select(
        F.col("fetched_at").alias("timestamp"),
        "id",
        "priceusd",
        F.lit(True).alias("landed"),
    )
    stored = quotes.where(F.col("timestamp") >= start).select(
        "timestamp",
        "id",
        positive("priceusd").alias("priceusd"),
        F.lit(False).alias("landed"),
    )
    is_landed = F.col("landed")
    per_key = (
        landed.unionByName(stored)
        .groupBy("timestamp", "id")
        .agg(
            F.bool_and(is_landed).alias("landed_only"),
            F.bool_and(~is_landed).alias("stored_only"),
            F.max(F.when(is_landed, F.col("priceusd"))).alias("landed_price"),
            F.max(F.when(~is_landed, F.col("priceusd"))).alias("stored_price"),
        )
    )
    state = (
        F.when(F.col("landed_only"), "landed_only")
        .when(F.col("stored_only"), "stored_only")
        .when(F.col("landed_price").eqNullSafe(F.col("stored_price")), "same")
        .otherwise("differs")
    )
    return per_key.select(
        "timestamp", "id", state.alias("state"), "landed_price", "stored_price"
    )

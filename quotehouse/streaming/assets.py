"""Tables with one row per asset, updated as responses arrive.

Spark's state store holds each asset's latest price or earliest sighting. Each micro-batch emits only
the assets it contains, which are appended to a merge-on-read table that deduplicates them at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.operators.envelopes import extract_records_with_id
from quotehouse.plans.feed.fields import extract_landed_prices
from quotehouse.sources.scratch import ScratchDir
from quotehouse.sources.tables import MergeOnReadTable, partition_by_hash
from quotehouse.streaming.runner import run_stream

CURRENT_PRICE_SCHEMA = StructType(
    schemas.required(
        id=schemas.TEXT, quoted_at=schemas.TIMESTAMP, priceusd=schemas.DOUBLE
    )
)
NEW_LISTING_SCHEMA = StructType(
    schemas.required(
        id=schemas.TEXT, first_seen=schemas.TIMESTAMP, request_id=schemas.TEXT
    )
)


def current_price_table(
    spark: SparkSession, path: str, num_buckets: int = 16
) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        path,
        CURRENT_PRICE_SCHEMA,
        partition_by_hash("id", num_buckets),
        _get_latest_prices,
    )


def listing_table(
    spark: SparkSession, path: str, num_buckets: int = 16
) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        path,
        NEW_LISTING_SCHEMA,
        partition_by_hash("id", num_buckets),
        _get_earliest_listings,
    )


def track_prices(
    responses: DataFrame,
    table: MergeOnReadTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Maintain the latest valid price for each asset by fetch time, regardless of arrival order."""
    prices = (
        extract_landed_prices(responses)
        .where(F.col("priceusd").isNotNull())
        .withColumnRenamed("fetched_at", "quoted_at")
    )
    run_stream(
        _get_latest_prices(prices),
        checkpoint,
        lambda batch_df, _: table.merge(batch_df),
        trigger_interval,
        output_mode="update",
    )


def track_listings(
    responses: DataFrame,
    history: DataFrame,
    table: MergeOnReadTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Record the assets that appear in the feed but not in ``history``, with the time each was first seen."""
    sightings = extract_records_with_id(responses).withColumnRenamed(
        "fetched_at", "first_seen"
    )
    with ScratchDir(table.spark) as run_scratch:
        known_ids_df = run_scratch.keep(history.select("id").distinct())

        def upsert_batch(batch_df: DataFrame, _: ScratchDir) -> None:
            table.merge(batch_df.join(known_ids_df, "id", "left_anti"))

        run_stream(
            _get_earliest_listings(sightings),
            checkpoint,
            upsert_batch,
            trigger_interval,
            output_mode="update",
        )


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return (
        prices.groupBy("id")
        .agg(F.max(F.struct("quoted_at", "priceusd")).alias("best"))
        .select("id", "best.*")
    )


def _get_earliest_listings(sightings: DataFrame) -> DataFrame:
    return (
        sightings.groupBy("id")
        .agg(F.min(F.struct("first_seen", "request_id")).alias("best"))
        .select("id", "best.*")
    )

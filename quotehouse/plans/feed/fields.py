"""Profile the fields of feed records without assuming a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse import schemas
from quotehouse.functions import json_values as json
from quotehouse.functions.clock import utc_date
from quotehouse.functions.measures import positive
from quotehouse.functions.parsing import parse_double
from quotehouse.operators.columns import ERROR_COLUMN
from quotehouse.operators.envelopes import extract_feed_records, extract_records_with_id
from quotehouse.plans.loading.records import typed_records, unique_bodies


def flatten_records(responses: DataFrame) -> DataFrame:
    """Flatten records to one row per leaf value, with its dotted ``path`` and JSON type (``kind``)."""
    records = extract_feed_records(unique_bodies(responses), marked=True)
    leaves = records.select(
        "request_id", "pos", F.inline(json.leaves(json.entries(F.col("record"))))
    )
    value, kind = F.col("value"), F.col("kind")
    return leaves.withColumn("kind", json.value_type(value)).select(
        "request_id",
        "pos",
        F.col("key").alias("path"),
        "kind",
        F.when(kind.isin("string", "boolean"), json.value_text(value)).alias(
            "text_value"
        ),
        F.when(kind == "number", json.value_text(value).cast("double")).alias(
            "number_value"
        ),
        F.array_size(json.elements(value)).alias("item_count"),
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return counts and first and last seen times per top-level key (case-sensitive) and JSON type."""
    records = extract_feed_records(unique_bodies(responses), marked=True)
    entries = records.select(
        "request_id", "fetched_at", F.inline(json.entries(F.col("record")))
    )
    # Grouping by response first reuses the partitioning from the deduplication step.
    per_response = entries.groupBy(
        "request_id",
        "fetched_at",
        F.col("key").alias("field"),
        json.value_type(F.col("value")).alias("kind"),
    ).count()
    return (
        per_response.groupBy("field", "kind")
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("in_table", F.lower("field").isin(*schemas.QUOTE_COLUMNS))
    )


def compute_rejection_rates(responses: DataFrame) -> DataFrame:
    """Count rejected records per fetch day and ``reason``, with their share of that day's records."""
    records = typed_records(unique_bodies(responses), keep_raw=False).where(
        F.col("pos").isNotNull()
    )
    day = utc_date("fetched_at").alias("day")
    reason = F.col(ERROR_COLUMN).alias("reason")
    per_response = records.groupBy("request_id", day, reason).count()
    return (
        per_response.groupBy("day", "reason")
        .agg(F.sum("count").alias("records"), F.count("*").alias("responses"))
        .withColumn(
            "share", F.col("records") / F.sum("records").over(Window.partitionBy("day"))
        )
        .where(F.col("reason").isNotNull())
    )


def extract_landed_prices(responses: DataFrame) -> DataFrame:
    """Return ``fetched_at, id, priceusd`` for each record with an id. Invalid prices become null."""
    raw_prices = extract_records_with_id(responses, ["priceusd"]).select(
        "fetched_at", "id", "priceusd"
    )
    return raw_prices.withColumn("priceusd", parse_double("priceusd")).withColumn(
        "priceusd", positive("priceusd")
    )

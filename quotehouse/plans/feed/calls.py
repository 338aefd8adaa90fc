"""Reports on the outcomes of feed API calls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schedule
from quotehouse.functions import clock
from quotehouse.operators.envelopes import (
    READABLE_OUTCOMES,
    deduplicate_responses,
    parse_envelopes,
)

HTTP_OK = 200
CATCH_UP_DELAY = timedelta(hours=1)

# Records are only counted, so an empty schema lets the parser skip their fields.
_EMPTY_SCHEMA = StructType()


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's ``outcome`` and ``record_count``, without shuffling the bodies."""
    parsed = parse_envelopes(
        responses.select("request_id", "status", "body"), _EMPTY_SCHEMA, on_error="tag"
    )
    record_count = F.when(F.col("outcome") == "empty", 0).otherwise(
        F.array_size("records")
    )
    return parsed.select(
        "request_id", "status", "outcome", record_count.alias("record_count")
    ).distinct()


def find_requests_to_retry(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the scheduled requests that have no valid response, with the failure ``reason``."""
    status = F.col("status")
    classified = classify_responses(
        responses.withColumn("body", F.when(status == HTTP_OK, F.col("body")))
    )
    reason = (
        F.when(F.col("outcome").isNull(), "unanswered")
        .when(status.isNull(), "timeout")
        .when(status != HTTP_OK, "http_error")
        .when(~F.col("outcome").isin(*READABLE_OUTCOMES), "bad_body")
    )
    return (
        requests.join(classified, "request_id", "left")
        .select(
            "request_id",
            schedule.run_day().alias("run_day"),
            "kind",
            "url",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def summarize_runs(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count calls by outcome per run day and kind. Responses with no matching request count as ``manual``."""
    deduplicated = deduplicate_responses(
        responses.select("request_id", "fetched_at", "status")
    )
    calls = requests.join(deduplicated, "request_id", "full").withColumns(
        {
            "kind": F.coalesce("kind", F.lit("manual")),
            "scheduled_at": F.coalesce("scheduled_at", "fetched_at"),
        }
    )
    has_response = F.col("fetched_at").isNotNull()
    is_success = F.col("status").eqNullSafe(HTTP_OK)
    delay = F.col("fetched_at") - F.col("scheduled_at")
    return calls.groupBy(schedule.run_day().alias("run_day"), "kind").agg(
        F.count("*").alias("calls"),
        F.count_if(is_success).alias("succeeded"),
        F.count_if(has_response & ~is_success).alias("failed"),
        F.count_if(~has_response).alias("unanswered"),
        F.count_if(delay > clock.interval_literal(CATCH_UP_DELAY)).alias("caught_up"),
        clock.seconds(F.max(delay)).alias("max_delay_seconds"),
    )

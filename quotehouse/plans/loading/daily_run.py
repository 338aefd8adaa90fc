"""The end-to-end daily job: fetch due requests, land the responses and load them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schedule, schemas
from quotehouse.functions import clock
from quotehouse.operators.envelopes import READABLE_OUTCOMES, parse_envelopes
from quotehouse.plans.loading.migration import initialize_table
from quotehouse.plans.loading.records import get_quarantine_table
from quotehouse.sources import datasets
from quotehouse.sources.feed import WAVE_SIZE, FeedConfig, land_responses
from quotehouse.sources.files import HadoopFileSystem
from quotehouse.sources.tables import Table
from quotehouse.streaming.ingest import ingest_incremental
from quotehouse.streaming.runner import run_stream

# Responses that share a request id must be exact duplicates, so each retry gets a new id.
RETRY_MARK = "#retry"
# ``answered_at`` is null unless the call returned status 200 and a parseable body.
CALL_OUTCOME = StructType(
    schemas.required(request_id=schemas.TEXT)
    + schemas.optional(answered_at=schemas.TIMESTAMP)
)


def run_due_requests(
    requests: DataFrame,
    feed: FeedConfig,
    data_dir: str,
    now: datetime,
    max_runs: int = 5,
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Fetch every request that is due at the UTC time ``now`` and load the results into ``data_dir``.

    Intended to be scheduled at each local midnight. Requests from missed runs have no landed response
    and are caught up; the feed only serves current data, so their quotes are timestamped at fetch time.
    A request without a valid response is retried on later runs, up to ``max_runs`` attempts in total.
    Reruns, including after a failure, never load data twice or reread previously processed bodies.

    Returns one row per run day with counts of ``requests``, those with a valid response (``answered``),
    those first answered on a later day (``caught_up``), and ``quarantined`` entries.
    """
    spark = requests.sparkSession
    table = initialize_table(spark, data_dir)
    quarantine = get_quarantine_table(
        spark, datasets.get_dataset_path(data_dir, "quarantine")
    )
    landing_path = datasets.get_dataset_path(data_dir, "api_responses")
    HadoopFileSystem(spark, landing_path).make_folder()

    due_requests = requests.where(F.col("scheduled_at") <= clock.timestamp_literal(now))
    with_attempts = due_requests.join(
        _summarize_calls_by_request(spark, data_dir), "request_id", "left"
    )
    pending = with_attempts.where(
        F.col("answered_at").isNull() & (F.coalesce("calls", F.lit(0)) < max_runs)
    )
    call_id = F.concat_ws(RETRY_MARK, "request_id", F.col("calls").cast("string"))
    land_responses(
        pending.withColumn("request_id", call_id).select(*due_requests.columns),
        feed,
        landing_path,
        wave_size,
    )
    responses = datasets.stream_parquet(spark, landing_path, schemas.RESPONSE)
    ingest_incremental(
        responses, table, quarantine, f"{data_dir}/_progress/asset_quotes"
    )

    quarantine_counts = quarantine.read().groupBy(_original_request_id()).count()
    return (
        due_requests.select("request_id", schedule.run_day().alias("run_day"))
        .join(_summarize_calls_by_request(spark, data_dir), "request_id", "left")
        .join(quarantine_counts, "request_id", "left")
        .groupBy("run_day")
        .agg(
            F.count("*").alias("requests"),
            F.count("answered_at").alias("answered"),
            F.count_if(schedule.run_day("answered_at") > F.col("run_day")).alias(
                "caught_up"
            ),
            F.coalesce(F.sum("count"), F.lit(0)).alias("quarantined"),
        )
    )


def _original_request_id() -> Column:
    return F.regexp_replace("request_id", rf"{RETRY_MARK}\d+$", "").alias("request_id")


def _summarize_calls_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's call count and first valid response time. Each response is classified only once."""
    outcomes = Table(spark, f"{data_dir}/_progress/call_outcomes", CALL_OUTCOME)

    def append_outcomes(batch: DataFrame, _: object) -> None:
        is_valid = (F.col("status") == 200) & F.col("outcome").isin(*READABLE_OUTCOMES)
        parsed = parse_envelopes(
            batch.select("request_id", "fetched_at", "status", "body"), on_error="tag"
        )
        outcomes.append(
            parsed.select(
                "request_id", F.when(is_valid, F.col("fetched_at")).alias("answered_at")
            )
        )

    run_stream(
        datasets.stream(spark, data_dir, "api_responses"),
        f"{data_dir}/_progress/judged_calls",
        append_outcomes,
    )
    calls = (
        outcomes.read()
        .withColumn("call_id", F.col("request_id"))
        .groupBy(_original_request_id())
    )
    return calls.agg(
        F.count_distinct("call_id").alias("calls"),
        F.min("answered_at").alias("answered_at"),
    )

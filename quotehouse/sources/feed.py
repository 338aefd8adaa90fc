"""Call the market-data feed from the executors and write its responses to a landing directory.

Feed calls are not reproducible, so the raw responses are persisted and all downstream
data is derived from the landed copy.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.functions import clock
from quotehouse.sources.datasets import read_parquet
from quotehouse.sources.feed_source import (
    RequestExecutor,
    RequestQueue,
    read_responses,
    stream_responses,
)
from quotehouse.sources.files import HadoopFileSystem
from quotehouse.sources.scratch import ScratchDir

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_PLACEHOLDER = "{api_key}"
WAVE_SIZE = 5_000
LANDED = StructType(schemas.RESPONSE.fields + schemas.required(attempts=schemas.INT))

_RETRIED_STATUSES = (408, 429, 500, 502, 503, 504)

# Takes the URL, a timeout in seconds and the request row; returns the status code and body.
Transport = Callable[[str, float, Mapping[str, Any]], tuple[int, str | None]]


def http_get(url: str, timeout: float, _request: Mapping[str, Any]) -> tuple[int, str]:
    """Send a GET request and return the status code and body. HTTP error statuses don't raise."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        charset = response.headers.get_content_charset() or "utf-8"
        return response.status or 200, response.read().decode(charset, errors="replace")


@dataclass(frozen=True)
class FeedConfig:
    """Feed client settings. At most ``tasks * threads`` requests run concurrently."""

    api_key: str = field(repr=False)
    timeout: float = 30.0
    max_attempts: int = 4
    backoff: float = 1.0
    threads: int = 4
    tasks: int | None = None
    transport: Transport = http_get

    def caller(self) -> RequestExecutor:
        return RequestExecutor(self.call, LANDED, self.threads)

    def call(self, request: Mapping[str, Any]) -> dict[str, Any]:
        """Send a request, retrying transient failures with exponential backoff up to ``max_attempts``."""
        url = request["url"].replace(KEY_PLACEHOLDER, quote(self.api_key, safe=""))
        attempts = 0
        while True:
            attempts += 1
            fetched_at = _utc_now()
            status, body = self._try_once(url, request)
            is_final = status is not None and status not in _RETRIED_STATUSES
            if is_final or attempts >= self.max_attempts:
                break
            time.sleep(self.backoff * 2 ** (attempts - 1))
        return {
            "request_id": request["request_id"],
            "fetched_at": fetched_at,
            "landed_at": _utc_now(),
            "status": status,
            "body": body and self._without_key(body),
            "attempts": attempts,
        }

    def _try_once(
        self, url: str, request: Mapping[str, Any]
    ) -> tuple[int | None, str | None]:
        try:
            return self.transport(url, self.timeout, request)
        except (OSError, HTTPException, ValueError, LookupError):
            return None, None
        except Exception as error:
            raise RuntimeError(self._without_key(repr(error))) from None

    def _without_key(self, text: str) -> str:
        for key_variant in {self.api_key, quote(self.api_key, safe="")} - {""}:
            text = text.replace(key_variant, KEY_PLACEHOLDER)
        return text


def fetch_snapshots(requests: DataFrame, feed: FeedConfig) -> DataFrame:
    """Fetch one response per ``request_id, url`` row; status and body are null if none was received.

    The API key is serialized with the data source, so it never appears in a plan, row or error. The
    requests are written eagerly, and every action on the result calls the feed again.
    """
    spark = requests.sparkSession
    return read_responses(
        spark,
        _enqueue_requests(requests, feed, ScratchDir(spark), waves=1),
        feed.caller(),
    )


def land_responses(
    requests: DataFrame, feed: FeedConfig, landing: str, wave_size: int = WAVE_SIZE
) -> DataFrame:
    """Fetch the requests missing from the ``landing`` directory and return all landed responses.

    Requests are streamed in sequential micro-batches (waves) of about ``wave_size``, which limits
    the responses lost if the application stops. ``landed_at`` is the write time of each micro-batch.
    """
    spark = requests.sparkSession

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchDir(spark) as batch_scratch:
            fetched_df = batch_scratch.keep(batch_df)
            fetched_df.withColumn(
                "landed_at", clock.timestamp_literal(_utc_now())
            ).write.mode("append").parquet(landing)

    # Resume from the landed data. A checkpointed offset would replay a batch written just before a shutdown.
    landed_ids_df = (
        read_landed_responses(spark, landing).select("request_id").distinct()
    )
    with ScratchDir(spark) as scratch:
        pending_df = scratch.keep(
            requests.join(landed_ids_df, "request_id", "left_anti")
        )
        if waves := -(-pending_df.count() // wave_size):
            responses_df = stream_responses(
                spark,
                _enqueue_requests(pending_df, feed, scratch, waves),
                feed.caller(),
            )
            query = (
                responses_df.writeStream.option(
                    "checkpointLocation", scratch.new_path()
                )
                .foreachBatch(write_batch)
                .start()
            )
            try:
                query.processAllAvailable()
            finally:
                query.stop()
    return read_landed_responses(spark, landing)


def read_landed_responses(spark: SparkSession, landing: str) -> DataFrame:
    """Read the responses in the ``landing`` directory, creating it if it doesn't exist."""
    HadoopFileSystem(spark, landing).make_folder()
    return read_parquet(spark, landing, LANDED)


def _enqueue_requests(
    requests: DataFrame, feed: FeedConfig, scratch: ScratchDir, waves: int
) -> RequestQueue:
    # Responses are much larger than requests, so Spark must not derive the task count from the input size.
    num_tasks = feed.tasks or requests.sparkSession.sparkContext.defaultParallelism
    return RequestQueue.write(requests, scratch.new_path(), waves, num_tasks)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)

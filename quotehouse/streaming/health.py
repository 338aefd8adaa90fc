"""Streaming monitors for the feed's API calls: error rates, incidents and overdue requests."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.functions import clock
from quotehouse.operators.envelopes import deduplicate_responses
from quotehouse.schemas import INT, LONG, TIMESTAMP, TEXT
from quotehouse.sources.scratch import ScratchDir
from quotehouse.sources.tables import Table, partition_by_day
from quotehouse.streaming.runner import run_stream

SLOT_DURATION = timedelta(minutes=15)
SLOTS_PER_WINDOW = 4
LATE_ARRIVAL_THRESHOLD = timedelta(minutes=10)
INCIDENT_GAP = timedelta(minutes=30)
RESPONSE_TIMEOUT = timedelta(minutes=15)

CALL_SCHEMA = StructType(
    schemas.required(request_id=TEXT, fetched_at=TIMESTAMP, landed_at=TIMESTAMP)
    + schemas.optional(status=INT)
)
CALL_SLOT_SCHEMA = StructType(
    schemas.required(slot=TIMESTAMP)
    + schemas.optional(status=INT)
    + schemas.required(
        calls=LONG, landed_late=LONG, first_at=TIMESTAMP, last_at=TIMESTAMP
    )
)
# Request events have a `kind` and `at` is the scheduled time. Response events have a null `kind` and `at` is the arrival time.
REQUEST_EVENT_SCHEMA = StructType(
    schemas.required(request_id=TEXT, at=TIMESTAMP) + schemas.optional(kind=TEXT)
)
OVERDUE_REQUEST_SCHEMA = StructType(
    schemas.required(
        request_id=TEXT, kind=TEXT, scheduled_at=TIMESTAMP, deadline=TIMESTAMP
    )
)


class FeedMonitor:
    """Counts calls per status and 15-minute slot, ignoring duplicates no matter how late they arrive.

    ``folder`` holds a date-partitioned call log and the aggregated counts. Duplicates share a fetch time,
    so each micro-batch recomputes only the dates it contains. The counts table has one row per slot and
    status, and the reports read only that table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._calls = Table(
            spark,
            f"{folder}/calls",
            CALL_SCHEMA,
            partition_by_day("fetched_at", "fetch_date"),
        )
        self._slots = Table(spark, f"{folder}/slots", CALL_SLOT_SCHEMA)

    def run(
        self, responses: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> None:
        run_stream(
            responses.select(*CALL_SCHEMA.names),
            checkpoint,
            self._apply,
            trigger_interval,
        )

    def health(self) -> DataFrame:
        """Count total, failed, rate-limited and late calls over one-hour windows that slide every 15 minutes."""
        window_starts = F.array(
            *(
                F.col("slot") - clock.interval_literal(SLOT_DURATION * offset)
                for offset in range(SLOTS_PER_WINDOW)
            )
        )
        calls, status = F.col("calls"), F.col("status")
        return (
            self._slots.read()
            .withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start")
            .agg(
                F.sum(calls).alias("responses"),
                F.sum(F.when(status == 200, 0).otherwise(calls)).alias("failed"),
                F.sum(F.when(status == 429, calls).otherwise(0)).alias("rate_limited"),
                F.sum("landed_late").alias("landed_late"),
            )
        )

    def incidents(self) -> DataFrame:
        """Sessionize failures by cause, starting a new incident after a gap longer than ``INCIDENT_GAP``.

        A slot is shorter than that gap, so it never spans two incidents.
        """
        failures_df = self._slots.read().where(~F.col("status").eqNullSafe(200))
        cause_window = Window.partitionBy("cause").orderBy("slot")
        gap = F.col("first_at") - F.lag("last_at").over(cause_window)
        return (
            failures_df.withColumn(
                "cause", F.coalesce(F.col("status").cast("string"), F.lit("timeout"))
            )
            .withColumn("after_pause", gap > clock.interval_literal(INCIDENT_GAP))
            .withColumn("incident", F.count_if("after_pause").over(cause_window))
            .groupBy("cause", "incident")
            .agg(
                F.min("first_at").alias("started_at"),
                F.max("last_at").alias("ended_at"),
                F.sum("calls").alias("failures"),
            )
            .drop("incident")
        )

    def _apply(self, batch_df: DataFrame, _: ScratchDir) -> None:
        affected_days = self._calls.append(deduplicate_responses(batch_df)).partitions
        is_late = F.col("landed_at") - F.col("fetched_at") > clock.interval_literal(
            LATE_ARRIVAL_THRESHOLD
        )
        recomputed_df = (
            deduplicate_responses(self._calls.read(affected_days))
            .groupBy(
                clock.floor_timestamp("fetched_at", SLOT_DURATION).alias("slot"),
                "status",
            )
            .agg(
                F.count("*").alias("calls"),
                F.count_if(is_late).alias("landed_late"),
                F.min("fetched_at").alias("first_at"),
                F.max("fetched_at").alias("last_at"),
            )
        )
        basis = self._slots.basis()
        unchanged_df = self._slots.read().where(
            ~clock.utc_date("slot").cast("string").isin(affected_days)
        )
        self._slots.replace(unchanged_df.unionByName(recomputed_df), basis=basis)


class OverdueTracker:
    """Maintains a table of scheduled requests that received no response by their deadline.

    Either stream may run ahead of the other, so both are written to one date-partitioned event log, and an
    alert stays open until an on-time response is processed. Such a response can only arrive on the request's
    scheduled date or the next day, which limits the partitions each micro-batch has to read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.alerts = Table(
            spark,
            f"{folder}/alerts",
            OVERDUE_REQUEST_SCHEMA,
            partition_by_day("scheduled_at", "due_date"),
        )
        self._events = Table(
            spark,
            f"{folder}/events",
            REQUEST_EVENT_SCHEMA,
            partition_by_day("at", "event_date"),
        )

    def run(
        self,
        requests: DataFrame,
        responses: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> None:
        request_events = requests.select(
            "request_id", F.col("scheduled_at").alias("at"), "kind"
        )
        response_events = responses.select("request_id", F.col("landed_at").alias("at"))
        run_stream(
            request_events.unionByName(response_events, allowMissingColumns=True),
            checkpoint,
            self._apply,
            trigger_interval,
        )

    def _apply(self, batch_df: DataFrame, _: ScratchDir) -> None:
        affected_days = _include_adjacent_days(
            self._events.append(batch_df.distinct()).partitions, -1
        )
        is_request = F.col("kind").isNotNull()
        event_time = F.col("at")
        requests_df = (
            self._events.read(_include_adjacent_days(affected_days, 1))
            .groupBy("request_id")
            .agg(
                F.max("kind").alias("kind"),
                F.max(F.when(is_request, event_time)).alias("scheduled_at"),
                F.max(F.when(~is_request, event_time)).alias("landed_at"),
            )
            .where(clock.utc_date("scheduled_at").cast("string").isin(affected_days))
            .withColumn(
                "deadline",
                F.col("scheduled_at") + clock.interval_literal(RESPONSE_TIMEOUT),
            )
        )
        is_on_time = F.col("landed_at").between(
            F.col("scheduled_at"), F.col("deadline")
        )
        self.alerts.replace(
            requests_df.where(~is_on_time.eqNullSafe(True)),
            affected_days,
            basis=self.alerts.basis(),
        )


def _include_adjacent_days(days: list[str], offset: int) -> list[str]:
    """Return ``days`` plus the day before (``offset=-1``) or after (``offset=1``) each one."""
    return sorted(
        {
            *days,
            *(str(date.fromisoformat(day) + timedelta(days=offset)) for day in days),
        }
    )

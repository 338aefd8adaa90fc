"""Scheduling helpers for the collector, which runs daily at local midnight."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.functions import clock

# Time zone of the midnight schedule, and the date of the first run.
SCHEDULE_TIMEZONE = "Europe/Helsinki"
FIRST_DAY = date(2025, 7, 28)


def run_day(
    timestamp_col: str = "scheduled_at", zone: str = SCHEDULE_TIMEZONE
) -> Column:
    """Return the local run date for a UTC timestamp."""
    return clock.local_date(timestamp_col, zone)


def days_between(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or no rows if ``start`` is after ``end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def missing_days(
    df: DataFrame,
    start: date = FIRST_DAY,
    end: date | None = None,
    zone: str = SCHEDULE_TIMEZONE,
) -> DataFrame:
    """Return the local dates from ``start`` to ``end`` inclusive that have no rows, based on ``timestamp``.

    ``end`` defaults to the latest date with data. ``due_at`` is that date's scheduled run time in UTC.
    """
    observed_days = df.select(
        run_day("timestamp", zone).alias("missing_day")
    ).distinct()
    last_day = observed_days.agg(F.max("missing_day").alias("last"))
    calendar = last_day.select(
        days_between(F.lit(start), F.lit(end) if end else F.col("last")).alias(
            "missing_day"
        )
    )
    return calendar.join(observed_days, "missing_day", "left_anti").withColumn(
        "due_at", clock.local_midnight_utc("missing_day", zone)
    )


def build_daily_requests(
    spark: SparkSession, url: str, start: date, end: date, zone: str = SCHEDULE_TIMEZONE
) -> DataFrame:
    """Build one request for ``url`` at each local midnight, for a feed without pagination."""
    days = spark.range(1).select(days_between(F.lit(start), F.lit(end)).alias("day"))
    return days.select(
        F.concat(F.lit("daily-"), F.col("day").cast("string")).alias("request_id"),
        clock.local_midnight_utc("day", zone).alias("scheduled_at"),
        F.lit("listing").alias("kind"),
        F.lit(url).alias("url"),
    )

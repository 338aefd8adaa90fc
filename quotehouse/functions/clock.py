"""Date and time arithmetic on ``timestamp_ntz`` values that represent UTC.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` convert a ``timestamp_ntz`` through
the session time zone, which shifts values that fall in a daylight-saving gap. These expressions
use only casts and intervals, so their results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotehouse.functions.names import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)
TIMESTAMP_TEXT_LENGTH = len("yyyy-MM-dd HH:mm:ss.ffffff")


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive UTC ``datetime``."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_literal(interval: timedelta) -> Column:
    """Build an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL {interval // MICROSECOND} MICROSECONDS")


def count_whole_intervals(duration: Column, interval: timedelta) -> Column:
    """Return the number of whole intervals in ``duration``, using integer division."""
    return F.call_function("div", duration, interval_literal(interval))


def seconds(duration: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return count_whole_intervals(duration, MICROSECOND) / 1e6


def floor_timestamp(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned ``interval``."""
    timestamp = column(timestamp)
    epoch_micros = count_whole_intervals(
        timestamp - timestamp_literal(datetime(1970, 1, 1)), MICROSECOND
    )
    return timestamp - interval_literal(MICROSECOND) * F.pmod(
        epoch_micros, F.lit(interval // MICROSECOND)
    )


def utc_date(timestamp: ColumnOrName = "timestamp") -> Column:
    """Return the UTC date of ``timestamp``."""
    return column(timestamp).cast("date")


def utc_month_start(timestamp: ColumnOrName = "timestamp") -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_date(timestamp), "month")


def local_date(timestamp: ColumnOrName, timezone: str) -> Column:
    """Return the local date of a UTC timestamp in ``timezone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), column(timestamp)).cast(
        "date"
    )


def local_midnight_utc(day: ColumnOrName, timezone: str) -> Column:
    """Return the UTC timestamp at which ``day`` starts in ``timezone``."""
    return F.convert_timezone(
        F.lit(timezone), F.lit("UTC"), column(day).cast("timestamp_ntz")
    )


def stamp_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff``, always with six fractional digits."""
    text = column(timestamp).cast("string")
    with_decimal_point = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.rpad(with_decimal_point, TIMESTAMP_TEXT_LENGTH, "0")

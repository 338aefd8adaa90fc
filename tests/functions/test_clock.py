from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from quotehouse.functions import clock
from tests.support import at, make_df, rows_of

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = at("2025-03-09 02:44:59.120000")


def test_results_are_independent_of_session_time_zone(spark):
    df = make_df(
        spark, [(DST_GAP_TIMESTAMP,), (at("1969-12-31 23:59:59"),)], "t timestamp_ntz"
    )
    result_df = df.select(
        clock.floor_timestamp("t", timedelta(minutes=15)),
        clock.stamp_text("t"),
        clock.utc_date("t"),
        clock.utc_month_start("t"),
    )
    assert rows_of(result_df) == [
        (
            at("1969-12-31 23:45"),
            "1969-12-31 23:59:59.000000",
            date(1969, 12, 31),
            date(1969, 12, 1),
        ),
        (
            at("2025-03-09 02:30"),
            "2025-03-09 02:44:59.120000",
            date(2025, 3, 9),
            date(2025, 3, 1),
        ),
    ]


def test_timestamp_differences_preserve_microseconds(spark):
    df = make_df(spark, [(DST_GAP_TIMESTAMP,)], "t timestamp_ntz")
    assert rows_of(
        df.select(
            clock.seconds(
                F.col("t") - clock.timestamp_literal(at("2025-03-09 01:44:59"))
            )
        )
    ) == [(3600.12,)]


def test_local_dates_respect_dst(spark):
    timestamps = ["2025-10-24 21:00", "2025-10-26 21:30", "2025-10-27 22:00"]
    local_date = clock.local_date("t", "Europe/Helsinki")
    df = make_df(spark, [(at(text),) for text in timestamps], "t timestamp_ntz")
    assert rows_of(
        df.select(local_date, clock.local_midnight_utc(local_date, "Europe/Helsinki"))
    ) == [
        (date(2025, 10, 25), at("2025-10-24 21:00")),
        (date(2025, 10, 26), at("2025-10-25 21:00")),
        (date(2025, 10, 28), at("2025-10-27 22:00")),
    ]

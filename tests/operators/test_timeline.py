"""Compare the time-sliced operators with window functions and Python loops on a mix of dense and sparse series."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotehouse.operators import timeline
from tests.support import assert_results_equal, at, make_df, rows_of

START = at("2025-01-01")


def time_ordered_window():
    return Window.partitionBy("id").orderBy("time")


def at_minute(minutes: float):
    return START + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    rng = random.Random(5)
    minutes_by_series = {
        "dense": {
            *range(0, 60, 10),
            *(rng.uniform(0, 60) for _ in range(200)),
            500,
            501,
            2000,
        },
        "sparse": {rng.uniform(0, 900) for _ in range(60)},
        "single": {30},
    }
    values = [1, 1, 1, 2, None]
    return [
        (name, at_minute(m), rng.choice(values))
        for name, minutes in minutes_by_series.items()
        for m in sorted(minutes)
    ]


@pytest.fixture(scope="module")
def series(spark, points):
    return make_df(spark, points, "id string, time timestamp_ntz, value int")


@pytest.fixture(params=["all sliced", "dense sliced"])
def is_long(series, request):
    return (
        timeline.long_series(series, short_rows=100)
        if request.param == "dense sliced"
        else None
    )


def test_long_series_matches_by_id_or_falls_back_to_all_series(series, monkeypatch):
    def get_long_series_ids(short_rows: int) -> set[str]:
        return {
            name
            for (name,) in rows_of(
                series.where(timeline.long_series(series, "id", short_rows)).select(
                    "id"
                )
            )
        }

    assert [get_long_series_ids(threshold) for threshold in (1000, 100, 10)] == [
        set(),
        {"dense"},
        {"dense", "sparse"},
    ]
    monkeypatch.setattr(timeline, "MAX_NAMED_SERIES", 1)
    monkeypatch.setattr(timeline, "MAX_UNSLICED_ROWS", 50)
    assert get_long_series_ids(10) == {"dense", "sparse", "single"}


@pytest.mark.parametrize("offsets", [{"a": -1}, {"a": 1}, {"a": -3, "b": -1, "c": 2}])
def test_lag_lead(series, offsets, is_long):
    expected_df = series.withColumns(
        {
            name: F.lead("time", offset).over(time_ordered_window())
            for name, offset in offsets.items()
        }
    )
    assert_results_equal(
        timeline.with_lag_lead(series, ["id"], "time", F.col("time"), offsets, is_long),
        expected_df,
    )


def test_sequence_numbers(series, is_long):
    expected_df = series.withColumn(
        "n", F.row_number().over(time_ordered_window()).cast("bigint")
    )
    assert_results_equal(
        timeline.with_sequence_number(series, ["id"], "time", "n", is_long), expected_df
    )


def test_constant_runs(series, points, is_long):
    runs = [
        list(run) for _, run in groupby(points, key=lambda point: (point[0], point[2]))
    ]
    result_df = timeline.find_constant_runs(series, ["id"], "time", "value", is_long)
    expected = sorted(
        (run[0][0], run[0][1], run[-1][1], run[0][2], len(run)) for run in runs
    )
    assert (
        rows_of(result_df.select("id", "run_start", "run_end", "value", "run_rows"))
        == expected
    )


@pytest.mark.parametrize("join", [timeline.asof_join, timeline.asof_lookup])
@pytest.mark.parametrize("tolerance", [None, timedelta(minutes=10)])
def test_asof_join(spark, series, points, join, tolerance, is_long):
    lookups = [
        (name, at_minute(m))
        for name in ("dense", "sparse", "single", "unknown", None)
        for m in range(-10, 2100, 10)
    ]
    lookups += [("dense", at_minute(30))] * 5

    def find_asof_match(name, timestamp):
        earliest = timestamp - tolerance if tolerance else START
        return max(
            ((t, v) for n, t, v in points if n == name and earliest <= t <= timestamp),
            default=(None, None),
        )

    schema = "id string, asked timestamp_ntz"
    result_df = join(
        make_df(spark, lookups, schema),
        series,
        ["id"],
        "asked",
        "time",
        tolerance,
        is_long,
    )
    expected = [(*lookup, *find_asof_match(*lookup)) for lookup in lookups]
    assert_results_equal(
        result_df, make_df(spark, expected, f"{schema}, time timestamp_ntz, value int")
    )

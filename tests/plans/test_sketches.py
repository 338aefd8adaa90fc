"""Compare sketch estimates with exact counts, on edge-case rows and on enough assets to saturate the sketches."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotehouse.functions import clock
from quotehouse.plans.market import queries, sketches
from quotehouse.sources import datasets
from tests.support import at, rows_of


@pytest.fixture(scope="module", params=["odd", "many"])
def quotes(spark, odd_folder, request):
    if request.param == "odd":
        return datasets.quotes(spark, odd_folder)
    return spark.range(0, 150_000, 1, 6).select(
        (
            clock.timestamp_literal(at("2025-01-01"))
            + clock.interval_literal(timedelta(days=14)) * (F.col("id") % 4)
        ).alias("timestamp"),
        F.floor(F.pow(10.0**7, F.rand(1))).cast("string").alias("id"),
        F.exp(3 * F.randn(2)).alias("changepercent24hr"),
    )


@pytest.fixture(scope="module")
def exact(quotes):
    return quotes.withColumn("day", clock.utc_date()).toArrow().to_pandas()


def test_estimates_active_assets_from_incrementally_stored_sketches(
    spark, quotes, exact, tmp_path
):
    table = sketches.get_sketch_table(spark, str(tmp_path / "sketches"))
    for batch_df in quotes.randomSplit([1.0, 1.0], seed=1):
        table.append(sketches.build_daily_asset_sketches(batch_df))
    estimates = rows_of(sketches.estimate_active_assets(table.read()))
    assert [day for day, *_ in estimates] == sorted(set(exact["day"]))
    for day, *window_estimates in estimates:
        for estimate, window_days in zip(window_estimates, (1, 30)):
            exact_count = exact["id"][
                exact["day"].between(day - timedelta(window_days - 1), day)
            ].nunique()
            assert estimate == pytest.approx(exact_count, rel=0.03)


def test_change_quantiles_are_within_rank_error(quotes, exact):
    changes_by_day = exact[np.isfinite(exact["changepercent24hr"])].groupby("day")[
        "changepercent24hr"
    ]
    estimates = rows_of(sketches.estimate_change_quantiles(quotes))
    assert {
        day: count for day, count, *_ in estimates
    } == changes_by_day.size().to_dict()
    for day, count, *quantiles in estimates:
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert (changes_by_day.get_group(day) < estimate).sum() <= (
                probability + 0.002
            ) * count + 1
            assert (changes_by_day.get_group(day) <= estimate).sum() >= (
                probability - 0.002
            ) * count - 1


def test_most_quoted_assets_are_within_error_bounds(quotes, exact):
    counts = exact["id"].value_counts()
    total = len(exact)
    estimates = {
        asset_id: (estimate, row_count)
        for asset_id, estimate, row_count in rows_of(
            sketches.estimate_most_quoted_assets(quotes)
        )
    }
    assert (
        set(counts[counts > 0.002 * total].index)
        <= set(estimates)
        <= set(counts[counts >= 0.001 * total].index)
    )
    for asset_id, (estimate, row_count) in estimates.items():
        assert abs(estimate - counts[asset_id]) <= 0.0002 * total and row_count == total


def test_active_assets_report_persists_sketches(spark, odd_folder):
    files = queries.approx_active_assets(spark, odd_folder).inputFiles()
    assert files and all("asset_sketches" in file for file in files)

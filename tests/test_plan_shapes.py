"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from quotehouse import catalog, jobs
from quotehouse.plans.loading.records import ingest_snapshots
from quotehouse.sources import datasets
from quotehouse.sources.tables import quote_table
from tests.support import get_executed_plan, make_quote, make_quotes_df

QUERIES = catalog.all_queries()
REPORTS = [
    name
    for category in ("quality", "market", "lookups")
    for name in catalog.public_functions(catalog.QUERY_MODULES[category])
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_equi_joins_and_no_python_udfs(spark, odd_folder, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_transform_has_no_shuffle_or_python_udfs(spark, odd_folder):
    plan = get_executed_plan(
        ingest_snapshots(
            datasets.responses(spark, odd_folder), index="batch", on_error="tag"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_price_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_folder):
    plan = get_executed_plan(QUERIES["period_returns"](spark, odd_folder))
    assert "GreaterThan(priceusd,0.0)" in plan
    assert (
        "ReadSchema: struct<timestamp:timestamp_ntz,id:string,priceusd:double>" in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "latest_quote_per_asset",
        "top_ten_per_day",
        "daily_top_movers",
        "capped_index_weights",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_folder, name):
    assert re.search(
        r"WindowGroupLimit .*, Partial",
        get_executed_plan(QUERIES[name](spark, odd_folder)),
    )


def test_daily_run_report_prunes_body_column(spark, odd_folder):
    assert "body" not in get_executed_plan(
        QUERIES["daily_run_report"](spark, odd_folder)
    )


def test_date_filter_prunes_partitions(spark, tmp_path):
    table = quote_table(spark, str(tmp_path / "quotes"))
    table.append(make_quotes_df(spark, [make_quote("2025-01-01", "a", 1.0)]))
    plan = get_executed_plan(table.scan().where("snapshot_date = '2025-01-01'"))
    assert re.search(r"PartitionFilters: \[[^\]]*snapshot_date", plan)


def test_query_time_bounds_prune_partitions(spark, tmp_path):
    daily_quotes = [
        make_quote(f"2025-01-0{day} 12:00", str(day), 1.0) for day in range(1, 5)
    ]
    quote_table(spark, datasets.get_dataset_path(tmp_path, "asset_quotes")).append(
        make_quotes_df(spark, daily_quotes)
    )
    bounds = {"since": datetime(2025, 1, 2, 12), "until": datetime(2025, 1, 3, 12)}
    result_df = jobs.query(
        spark, str(tmp_path), "SELECT id FROM asset_quotes", **bounds
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*snapshot_date#\d+ >= 2025-01-02",
        get_executed_plan(result_df),
    )
    assert [row.id for row in result_df.collect()] == ["2"]


@pytest.mark.parametrize("name", ["cross_rates", "reported_rank_audit"])
def test_nested_joins_keep_plan_size_bounded(spark, odd_folder, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_folder))
    assert (
        "asset_quotes" not in plan
        and plan.count("FileScan") <= 7
        and plan.count("Exchange") <= 12
    )

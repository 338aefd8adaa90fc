from __future__ import annotations

import math

import pytest

from quotehouse.operators.query import run_query
from tests.support import make_df, get_executed_plan

PRICES = [
    ("a", 3.0),
    ("b", None),
    ("c", 1.0),
    ("5%", 2.0),
    ("n", math.nan),
    ("i", math.inf),
]


@pytest.fixture
def prices(spark):
    return {"prices": make_df(spark, PRICES, "id string, p double")}


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"order_by": "p"}, ["c", "5%", "a", "i", "n", "b"]),
        ({"order_by": "p DESC", "limit": 3}, ["b", "n", "i"]),
        ({"order_by": ["p desc nulls last", "id"], "limit": 1}, ["n"]),
        ({"order_by": "p nulls first, id", "limit": 2}, ["b", "c"]),
        ({"where": "p > 1", "order_by": "p", "limit": 1}, ["5%"]),
        ({"where": "id = '5%'"}, ["5%"]),
        ({"where": " ", "order_by": "", "limit": 0}, [name for name, _ in PRICES]),
    ],
)
def test_applies_filter_then_order_then_limit(spark, prices, settings, expected):
    result_df = run_query(spark, "SELECT * FROM {prices}", tables=prices, **settings)
    assert [row.id for row in result_df.collect()] == expected


def test_bound_values_and_identifiers_prevent_sql_injection(spark, prices):
    sql = "SELECT IDENTIFIER(:shown) FROM {prices} WHERE id = :wanted"
    assert run_query(
        spark, sql, {"wanted": "a"}, columns={"shown": "p"}, tables=prices
    ).collect() == [(3.0,)]
    assert run_query(
        spark, sql, {"wanted": "a' OR '1'='1"}, columns={"shown": "p"}, tables=prices
    ).isEmpty()
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        run_query(
            spark, sql, {"wanted": "a"}, columns={"shown": "p`, `id"}, tables=prices
        )


@pytest.mark.parametrize(
    "settings", [{"order_by": "p; DROP TABLE prices"}, {"limit": -1}]
)
def test_rejects_invalid_settings(spark, prices, settings):
    with pytest.raises(ValueError):
        run_query(spark, "SELECT * FROM {prices}", tables=prices, **settings)


def test_order_by_with_limit_avoids_full_sort(spark):
    assert "TakeOrderedAndProject" in get_executed_plan(
        run_query(spark, "FROM range(99)", order_by="id desc", limit=3)
    )

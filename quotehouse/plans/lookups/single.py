"""Predefined queries built on ``run_query``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.ordering import build_sort_columns
from quotehouse.operators.query import run_query

TOP_LOSERS_ORDER = "changepercent24hr, timestamp desc, id, index, rank"

_NAME_SEARCH_SQL = """
    SELECT id,
           count(*) AS row_count,
           max(IDENTIFIER(:measure)) FILTER (WHERE abs(IDENTIFIER(:measure)) < double('inf')) AS max_value
    FROM {quotes}
    WHERE contains(name, :needle)
    GROUP BY id
"""


def get_top_losers(
    quotes: DataFrame, max_rank: int = 100, limit: int = 1000
) -> DataFrame:
    """Return the quotes ranked within ``max_rank`` with the worst 24-hour change, numbered by ``position``."""
    if limit < 1:
        raise ValueError("The positions are counted in one task, so a limit is needed")
    losers = run_query(
        quotes.sparkSession,
        "SELECT index, timestamp, id, rank, changepercent24hr FROM {quotes}",
        where=F.col("rank") <= max_rank,
        order_by=TOP_LOSERS_ORDER,
        limit=limit,
        tables={"quotes": quotes},
    )
    return losers.select(
        F.row_number()
        .over(Window.orderBy(*build_sort_columns(TOP_LOSERS_ORDER)))
        .alias("position"),
        "*",
    )


def search_names(quotes: DataFrame, search_text: str, measure: str) -> DataFrame:
    """Return the row count and maximum finite ``measure`` per asset, for names containing the literal ``search_text``."""
    return run_query(
        quotes.sparkSession,
        _NAME_SEARCH_SQL,
        {"needle": search_text},
        columns={"measure": measure},
        tables={"quotes": quotes},
    )

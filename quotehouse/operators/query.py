"""Run a parameterised SQL query, then filter, sort and limit its result."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from quotehouse.functions.names import quoted
from quotehouse.functions.ordering import SortKeys, build_sort_columns


def run_query(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    where: Column | str | None = None,
    order_by: SortKeys | None = None,
    limit: int | None = None,
    *,
    columns: Mapping[str, str] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ``sql`` and apply the optional filter, sort and limit, in that order.

    In the query, ``:name`` is a placeholder for a value in ``args``, ``IDENTIFIER(:name)`` for a column
    name in ``columns`` and ``{name}`` for a DataFrame in ``tables``. Spark binds all three, so
    quotes and wildcards in them have no special meaning.
    """
    params = {
        **(args or {}),
        **{key: quoted(name) for key, name in (columns or {}).items()},
    }
    result = spark.sql(sql, args=params or None, **(tables or {}))
    return limit_rows(sort_rows(filter_rows(result, where), order_by), limit)


def filter_rows(df: DataFrame, where: Column | str | None) -> DataFrame:
    """Keep the rows that satisfy a predicate. ``None`` or a blank string keeps all rows."""
    if where is None or (isinstance(where, str) and not where.strip()):
        return df
    return df.where(where)


def sort_rows(df: DataFrame, order_by: SortKeys | None) -> DataFrame:
    """Sort by keys such as ``"rank, priceusd desc"``, treating null as the greatest value."""
    sort_columns = build_sort_columns(order_by)
    return df.orderBy(*sort_columns) if sort_columns else df


def limit_rows(df: DataFrame, n: int | None) -> DataFrame:
    """Return the first ``n`` rows, or all for ``None`` or 0. After a sort, each task keeps only its top ``n``."""
    if n is not None and n < 0:
        raise ValueError(f"A row limit can't be negative, got {n}")
    return df.limit(n) if n else df

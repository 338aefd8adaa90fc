"""Top-k selection and deduplication per key, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.ordering import SortKeys, build_sort_columns
from quotehouse.operators.joins import bloom_semi_join


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKeys,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows for each key, numbered from 1 in ``rank_col``.

    Spark plans a row number with a constant bound as a ``WindowGroupLimit``: every input task
    keeps only its own top ``k`` rows per key before the shuffle, so hot keys don't cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*build_sort_columns(order_by))
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= k
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortKeys) -> DataFrame:
    """Return the first row for each key, with all its columns."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def all_not_null(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the columns is null."""
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


def filter_new_rows(
    df: DataFrame,
    existing_df: DataFrame | None,
    keys: Sequence[str],
    order_by: SortKeys | None = None,
) -> DataFrame:
    """Return the rows that can be inserted into ``existing_df`` under a unique constraint on ``keys``.

    ``None`` is treated as an empty table. Existing rows take precedence, then the first new row by
    ``order_by``, which defaults to the non-key columns so that the result is deterministic. A key
    containing a null never conflicts. Existing keys are pre-filtered with a Bloom filter of the new
    keys before the anti join, so the shuffle scales with the size of ``df``.
    """
    order_by = order_by or [name for name in df.columns if name not in keys] or keys
    new_df = first_per_key(df.where(all_not_null(keys)), keys, order_by)
    if existing_df is not None:
        new_df = new_df.join(
            bloom_semi_join(existing_df.select(*keys), df, keys).distinct(),
            list(keys),
            "left_anti",
        )
    return df.where(~all_not_null(keys)).unionByName(new_df)

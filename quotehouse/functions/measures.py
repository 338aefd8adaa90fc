"""Predicates and bucketing expressions for numeric quote columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotehouse.functions.names import ColumnOrName, column

# Inclusive upper bound on the rank for each tier; anything beyond these is labeled "rest".
RANK_TIERS = {"top10": 10, "top100": 100, "top1000": 1000}


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither infinite nor NaN, which Spark orders above infinity. Null returns null."""
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive, using two comparisons that support Parquet pushdown."""
    value = column(value)
    return (value > 0.0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), column(value))


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), column(value))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return an aggregate that checks for at least two distinct values. Exact, unlike a variance check."""
    return F.min(column(value)) < F.max(column(value))


def rank_tier(rank: ColumnOrName = "rank") -> Column:
    """Return the tier name for ``rank``."""
    tiers = [
        F.when(column(rank) <= max_rank, tier) for tier, max_rank in RANK_TIERS.items()
    ]
    return F.coalesce(*tiers, F.lit("rest"))

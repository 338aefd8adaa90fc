"""Helpers for referencing columns whose names may contain dots or backticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a single Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return the column with the literal name ``value``, or ``value`` itself if it is already a Column."""
    return F.col(quoted(value)) if isinstance(value, str) else value

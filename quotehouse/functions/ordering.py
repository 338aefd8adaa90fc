"""Sort expressions with PostgreSQL-style null ordering."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotehouse.functions.names import column

SortKeys = str | Iterable[str]

_SORT_KEY = re.compile(
    r"(?P<name>\S+)(?:\s+(?P<direction>asc|desc))?(?:\s+nulls\s+(?P<nulls>first|last))?",
    re.IGNORECASE,
)


def build_sort_columns(keys: SortKeys | None) -> list[Column]:
    """Build sort columns from a list or comma-separated string of ``column [asc|desc] [nulls first|last]``.

    By default, nulls sort last in ascending order and first in descending order, which is the
    reverse of Spark's default. NaN sorts above every number, and strings use binary ordering.
    Blank keys are ignored.
    """
    return [_build_sort_column(*key) for key in parse_sort_keys(keys)]


def parse_sort_keys(keys: SortKeys | None) -> list[tuple[str, bool, bool]]:
    """Parse sort keys into ``(column_name, descending, nulls_first)`` tuples."""
    raw_keys = keys.split(",") if isinstance(keys, str) else keys or ()
    return [_parse_sort_key(key) for key in raw_keys if key.strip()]


def nulls_last_struct(names: Iterable[str]) -> Column:
    """Build a struct of the named columns whose ``min`` is the first row in ascending, nulls-last order."""
    fields = []
    for name in names:
        fields += [column(name).isNull().alias(f"_{name}_is_null"), column(name)]
    return F.struct(*fields)


def _parse_sort_key(key: str) -> tuple[str, bool, bool]:
    match = _SORT_KEY.fullmatch(key.strip())
    if match is None:
        raise ValueError(
            f"Expected 'column [asc|desc] [nulls first|last]', got {key!r}"
        )
    descending = (match["direction"] or "").lower() == "desc"
    return (
        match["name"],
        descending,
        match["nulls"].lower() == "first" if match["nulls"] else descending,
    )


def _build_sort_column(name: str, descending: bool, nulls_first: bool) -> Column:
    sort_col = column(name)
    if descending:
        return (
            sort_col.desc_nulls_first() if nulls_first else sort_col.desc_nulls_last()
        )
    return sort_col.asc_nulls_first() if nulls_first else sort_col.asc_nulls_last()

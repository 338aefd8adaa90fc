"""Parse numbers and timestamps from strings, returning null for invalid input.

Spark's casts are too permissive for feed data (they accept ``1.5d``, ``0x1p3`` and a bare year)
and raise under ANSI mode, so each cast here is guarded by a regex and never raises.
Leading and trailing spaces are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotehouse.functions.names import ColumnOrName, column


def _full_match_pattern(pattern: str) -> str:
    return rf"\A *(?:{pattern}) *\z"


_INTEGER = _full_match_pattern(r"[+-]?\d+")
_PLAIN_DECIMAL = _full_match_pattern(r"(?<sign>[+-]?)(?=\.?\d)(?<whole>\d*)\.\d*")
# For speed, this checks only the character set; the cast then validates the syntax.
_NUMBER = _full_match_pattern(r"[0123456789.eE+-]+|[+-]?(?i:inf|infinity)")
_NAN = _full_match_pattern(r"[+-]?(?i:nan)")
_TIMESTAMP = _full_match_pattern(r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?")


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``data_type``."""
    text = column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_whole_part(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an integer, or truncate a decimal such as ``7.9`` towards zero. Scientific notation returns null."""
    text = column(text)
    truncated = F.regexp_replace(text, _PLAIN_DECIMAL, "${sign}0${whole}")
    return F.coalesce(
        parse_integer(text, data_type), parse_integer(truncated, data_type)
    )


def parse_double(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation, or an optionally signed, case-insensitive ``nan``, ``inf`` or ``infinity``."""
    text = column(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double")).when(
        text.rlike(_NAN), math.nan
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with optional fractional seconds."""
    text = column(text)
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))

"""Full-table cleanup transformations. Each is idempotent and returns the cleaned rows."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse import schemas
from quotehouse.functions.clock import utc_date
from quotehouse.functions.names import column
from quotehouse.functions.ordering import nulls_last_struct
from quotehouse.operators.columns import nan_to_null
from quotehouse.operators.numbering import with_global_row_number
from quotehouse.operators.selection import first_per_key
from quotehouse.plans.series import max_quote_date

SCRUBBED_COLUMNS = (*schemas.MEASURES, "explorer")
SERIAL_ORDER = ("timestamp", "rank", "id", "index")
FULL_RETENTION_DAYS = 30


def scrub_nan(quotes: DataFrame) -> DataFrame:
    """Replace NaN measures and ``nan`` explorer URLs with null, counting them per row in ``values_nulled``."""
    nan_flags = [F.isnan(name) for name in schemas.MEASURES] + [
        F.col("explorer").eqNullSafe("nan")
    ]
    with_nan_count = quotes.withColumn(
        "values_nulled", reduce(add, (flag.cast("int") for flag in nan_flags))
    )
    return nan_to_null(with_nan_count, SCRUBBED_COLUMNS)


def renumber(quotes: DataFrame) -> DataFrame:
    """Reassign ``index`` from 1, ordered by timestamp, rank and asset. The previous value is kept in ``old_index``."""
    numbered = with_global_row_number(quotes, SERIAL_ORDER, "new_index")
    return numbered.withColumnRenamed("index", "old_index").withColumnRenamed(
        "new_index", "index"
    )


def find_duplicate_keys(quotes: DataFrame) -> DataFrame:
    """Return the (timestamp, id) keys that have more than one row. Only the key columns are shuffled."""
    return (
        quotes.groupBy(*schemas.QUOTE_KEY)
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )


def drop_replays(quotes: DataFrame) -> DataFrame:
    """Deduplicate by timestamp and asset, keeping the row with the lowest index and adding a ``copies`` count.

    Extra columns take the first non-null value among the duplicates, since only some loads populate them.
    This sorts and shuffles every input row, so for a large history pass only the rows that may be
    duplicates (see :func:`find_duplicate_keys`).
    """
    non_key_columns = [
        name for name in schemas.STORED_QUOTE.names if name not in schemas.QUOTE_KEY
    ]
    extra_columns = [
        name for name in quotes.columns if name not in schemas.STORED_QUOTE.names
    ]
    deduplicated = quotes.groupBy(*schemas.QUOTE_KEY).agg(
        F.min(nulls_last_struct(non_key_columns)).alias("row"),
        F.count("*").alias("copies"),
        *(first_filled(name).alias(name) for name in extra_columns),
    )
    row_fields = {name: F.col("row")[name] for name in non_key_columns}
    return deduplicated.withColumns(row_fields).select(
        *schemas.STORED_QUOTE.names, *map(column, extra_columns), "copies"
    )


def first_filled(name: str) -> Column:
    """Return an aggregate expression for the column's first non-null value in ``index`` order."""
    return F.min(
        F.when(column(name).isNotNull(), F.struct("index", column(name).alias("value")))
    )["value"]


def thin(quotes: DataFrame, full_days: int = FULL_RETENTION_DAYS) -> DataFrame:
    """Keep all rows of the last ``full_days`` calendar days and downsample older days to each asset's closing quote."""
    past_retention = is_past_retention(quotes, full_days)
    return quotes.where(~past_retention).unionByName(
        closing_quotes(quotes.where(past_retention))
    )


def is_past_retention(quotes: DataFrame, full_days: int) -> Column:
    """Return a predicate that matches rows older than the table's last ``full_days`` calendar days."""
    return utc_date() <= F.date_sub(max_quote_date(quotes), full_days)


def closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest row per asset and day, breaking ties by lowest index (first loaded)."""
    sort_order = ["timestamp desc", "index", "priceusd desc nulls last"]
    return first_per_key(
        quotes.withColumn("day", utc_date()), ["id", "day"], sort_order
    ).drop("day")

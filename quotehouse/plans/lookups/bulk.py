"""Run a table of lookups in bulk, each with its own asset, time range, sort order and limit.

Joining lookups to quotes on the asset id would pair every lookup for a hot key with every one
of its quotes. This approach scales with the size of the results instead:

1. The quotes and the lookups' bounds are sorted together and numbered, which turns each time
   range into a range of consecutive sequence numbers.
2. Each range is decomposed into a few aligned blocks of size 1, 64, 64^2 or 64^3.
3. Each block is ranked once per sort order, shared by all the lookups that use it, and each lookup
   takes only the block's top N rows, where N is the most rows that the lookup can return.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions import clock
from quotehouse.functions.ordering import build_sort_columns
from quotehouse.operators import numbering, timeline
from quotehouse.operators.joins import skew_join
from quotehouse.plans.series import get_valid_prices

SORT_MEASURES = ("priceusd", "volumeusd24hr", "vwap24hr")
ORDERINGS = tuple(
    f"{name}{direction}"
    for name in ("timestamp", *SORT_MEASURES)
    for direction in ("", " desc")
)
ANSWER_COLUMNS = ("index", "timestamp", *SORT_MEASURES)

FAN_OUT = 64
LEVELS = 4
# A lookup with more candidate rows than this uses a distributed sort instead of a single-task window.
TASK_ROWS = 1_000_000

_ANSWER_ORDER = ("rising", "falling desc", "newest desc", "seq")


def get_prices_as_of(lookups: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest valid price of each lookup's asset as of ``to_ts``, or overall if ``to_ts`` is null."""
    asof_lookups = lookups.select(
        "lookup_id",
        "id",
        F.coalesce("to_ts", clock.timestamp_literal(datetime.max)).alias("asked_at"),
    )
    prices = get_valid_prices(quotes).withColumnRenamed("timestamp", "quoted_at")
    is_long_series = timeline.long_series(
        quotes.select("id").union(lookups.select("id"))
    )
    results = timeline.asof_lookup(
        asof_lookups, prices, ["id"], "asked_at", "quoted_at", is_long=is_long_series
    )
    return results.select("lookup_id", "id", "quoted_at", "priceusd")


def answer_lookups(
    lookups: DataFrame,
    quotes: DataFrame,
    fan_out: int = FAN_OUT,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return the result rows of each lookup, with their ``position`` in that result."""
    block_sizes = [fan_out**level for level in range(LEVELS)]
    rows, ranges = _assign_sequence_ranges(lookups, quotes)
    range_length = F.col("high") - F.col("low")
    row_limit = F.col("wanted")
    max_blocks = 2 * fan_out * LEVELS + range_length / block_sizes[-1]
    is_oversized = F.least(range_length, row_limit * max_blocks) > task_rows

    lookup_window = Window.partitionBy("lookup_id").orderBy(
        *build_sort_columns(_ANSWER_ORDER)
    )
    results = _select_candidate_rows(
        ranges.where(~is_oversized), rows, block_sizes
    ).withColumn("position", F.row_number().over(lookup_window))
    if not ranges.where(is_oversized).isEmpty():
        candidates = _select_candidate_rows(
            ranges.where(is_oversized), rows, block_sizes
        )
        results = results.unionByName(
            numbering.with_row_number(
                candidates, ["lookup_id"], _ANSWER_ORDER, "position"
            )
        )
    return results.where(F.col("position") <= row_limit).select(
        "lookup_id", F.col("position").cast("int").alias("position"), *ANSWER_COLUMNS
    )


def filter_valid_lookups(lookups: DataFrame) -> DataFrame:
    """Drop lookups with a null asset id or with ``from_ts`` after ``to_ts``."""
    return lookups.where(
        F.col("id").isNotNull() & ~(F.col("from_ts") > F.col("to_ts")).eqNullSafe(True)
    )


def _assign_sequence_ranges(
    lookups: DataFrame, quotes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the quotes numbered by ``seq`` in tie-break order, and the lookups as ranges ``low <= seq < high``."""
    valid_lookups = filter_valid_lookups(lookups)
    bounds = valid_lookups.select(
        "lookup_id",
        "id",
        F.when(F.col("order_by").isin(*ORDERINGS), F.col("order_by"))
        .otherwise("timestamp")
        .alias("ordering"),
        F.when(F.col("nr_to_return") > 0, F.col("nr_to_return")).alias("limit"),
        F.inline(
            F.array(
                _range_bound("from_ts", datetime.min, -1),
                _range_bound("to_ts", datetime.max, 1),
            )
        ),
    )
    matched_quotes = skew_join(
        quotes.select("id", *ANSWER_COLUMNS),
        valid_lookups.select("id").distinct(),
        ["id"],
        "left_semi",
    )
    combined = matched_quotes.withColumn("side", F.lit(0)).unionByName(
        bounds, allowMissingColumns=True
    )
    numbered = numbering.with_global_row_number(
        combined, ["id", "timestamp", "side", "index", *SORT_MEASURES], "seq"
    )

    ranges = (
        numbered.where(F.col("side") != 0)
        .groupBy("lookup_id", "ordering", "limit")
        .agg((F.min("seq") + 1).alias("low"), F.max("seq").alias("high"))
        .withColumn("wanted", F.least("limit", F.col("high") - F.col("low")))
        .where(F.col("wanted") > 0)
    )
    return numbered.where(F.col("side") == 0).select("seq", *ANSWER_COLUMNS), ranges


def _range_bound(name: str, default: datetime, side: int) -> Column:
    return F.struct(
        F.coalesce(name, clock.timestamp_literal(default)).alias("timestamp"),
        F.lit(side).alias("side"),
    )


def _select_candidate_rows(
    ranges: DataFrame, rows: DataFrame, block_sizes: list[int]
) -> DataFrame:
    """Return, for each lookup, the top rows of the blocks that cover its range."""
    blocks = _find_covering_blocks(ranges, block_sizes)
    is_unit_block = F.col("size") == 1
    requested_ranks = blocks.select(
        "lookup_id",
        "ordering",
        "wanted",
        "size",
        "block",
        F.when(is_unit_block, "").otherwise(F.col("ordering")).alias("ranked_by"),
        F.explode(
            F.sequence(F.lit(1), F.when(is_unit_block, 1).otherwise(F.col("wanted")))
        ).alias("place"),
    )
    unit_rows = rows.withColumns(
        {
            "size": F.lit(1),
            "block": F.col("seq"),
            "ranked_by": F.lit(""),
            "place": F.lit(1),
        }
    )
    top_rows = _top_rows_per_block(
        blocks.where(~is_unit_block), rows, block_sizes[1:]
    ).select(*unit_rows.columns)
    candidates = skew_join(
        requested_ranks,
        unit_rows.union(top_rows),
        ["size", "block", "ranked_by", "place"],
    )
    return _with_sort_values(
        candidates.select("lookup_id", "ordering", "wanted", "seq", *ANSWER_COLUMNS)
    )


def _find_covering_blocks(ranges: DataFrame, block_sizes: list[int]) -> DataFrame:
    """Cover each range with the largest aligned blocks that fit and exceed its limit, then with single-row blocks."""
    low = F.col("low")
    high = F.col("high")
    top_block = F.col("top_block")
    subranges = (
        ranges.withColumn(
            "top_block",
            F.explode(
                F.sequence(
                    _int_div(low, block_sizes[-1]), _int_div(high - 1, block_sizes[-1])
                )
            ),
        )
        .withColumns(
            {
                "low": F.greatest(low, top_block * block_sizes[-1]),
                "high": F.least(high, (top_block + 1) * block_sizes[-1]),
            }
        )
        .repartition("lookup_id", "top_block")
    )

    def aligned_span(size: int) -> Column:
        start = _int_div(low + size - 1, size) * size
        end = _int_div(high, size) * size
        return F.when(
            (start < end) & (F.col("wanted") < size),
            F.struct(start.alias("start"), end.alias("end")),
        )

    full_span = F.struct(low.alias("start"), high.alias("end"))
    spans = {
        f"span_{size}": aligned_span(size) if size > 1 else full_span
        for size in block_sizes
    }

    # Each level covers the remainder of its span on either side of the next coarser non-null span.
    segments = []
    for level, size in enumerate(block_sizes):
        span, *coarser_spans = map(F.col, list(spans)[level:])
        intervals = [(span["start"], span["end"])]
        if coarser_spans:
            inner_span = F.coalesce(*coarser_spans)
            intervals = [
                (span["start"], F.coalesce(inner_span["start"], span["end"])),
                (inner_span["end"], span["end"]),
            ]
        segments += [
            F.struct(
                F.lit(size).alias("size"), lower.alias("start"), upper.alias("end")
            )
            for lower, upper in intervals
        ]

    start, end, size = F.col("start"), F.col("end"), F.col("size")
    return (
        subranges.withColumns(spans)
        .select("lookup_id", "ordering", "wanted", F.inline(F.array(*segments)))
        .where(start < end)
        .withColumn(
            "block",
            F.explode(F.sequence(_int_div(start, size), _int_div(end, size) - 1)),
        )
    )


def _top_rows_per_block(
    blocks: DataFrame, rows: DataFrame, block_sizes: list[int]
) -> DataFrame:
    block_limits = blocks.groupBy("size", "block", "ordering").agg(
        F.max("wanted").alias("wanted")
    )
    block_rows = rows.withColumn(
        "size", F.explode(F.array(*map(F.lit, block_sizes)))
    ).withColumn("block", _int_div(F.col("seq"), F.col("size")))
    block_window = Window.partitionBy("size", "block", "ordering").orderBy(
        *build_sort_columns(_ANSWER_ORDER)
    )
    return (
        _with_sort_values(block_rows.join(block_limits, ["size", "block"]))
        .withColumn("place", F.row_number().over(block_window))
        .where(F.col("place") <= F.col("wanted"))
        .withColumnRenamed("ordering", "ranked_by")
    )


def _with_sort_values(rows: DataFrame) -> DataFrame:
    """Add the shared sort key columns, populating only the one that each row's ``ordering`` uses."""

    def measure_sort_key(direction: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("ordering") == name + direction, F.col(name))
                for name in SORT_MEASURES
            )
        )

    timestamp_desc_key = F.when(
        F.col("ordering") == "timestamp desc", F.col("timestamp")
    )
    return rows.withColumns(
        {
            "rising": measure_sort_key(""),
            "falling": measure_sort_key(" desc"),
            "newest": timestamp_desc_key,
        }
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))

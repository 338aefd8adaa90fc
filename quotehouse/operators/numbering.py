"""Assign global row numbers without moving all rows to a single partition.

The rows are range-partitioned and sorted, numbered within each partition, and offset by the row
counts of the preceding partitions. The intermediate result is materialised in the shared scratch
directory, because range boundaries are sampled and would differ if the plan were re-evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.ordering import SortKeys, build_sort_columns
from quotehouse.operators.joins import skew_join
from quotehouse.sources.scratch import ScratchDir

RESPONSE_ORDER = ("fetched_at", "request_id", "pos")
MAX_BROADCAST_WORDS = 1 << 20

_WORDS_PER_BLOCK = 1 << 16


def salted_sort(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Sort with the input partition ID as a tiebreaker, so that a large group of ties spans several tasks."""
    salted_df = df.withColumn("_input_task", F.spark_partition_id())
    return salted_df.orderBy(*build_sort_columns(order_by), "_input_task").drop(
        "_input_task"
    )


def assign_row_numbers(
    sorted_df: DataFrame,
    output_col: str,
    first: int = 1,
    *,
    counted: Column | None = None,
    piece: Column | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Number rows consecutively from ``first`` in their existing order.

    Rows that don't satisfy ``counted`` get null and don't consume a number. ``piece`` identifies and
    orders the splits, each of which is read by a single task; it defaults to the partition ID.
    """
    monotonic_id = F.monotonically_increasing_id()
    with_ids_df = (scratch or ScratchDir(sorted_df.sparkSession)).keep(
        sorted_df.withColumns(
            {
                "_piece": F.spark_partition_id() if piece is None else piece,
                "_mark": (
                    monotonic_id if counted is None else F.when(counted, monotonic_id)
                ),
            }
        )
    )
    # One row per task or file split, which bounds the window and the broadcast. The offsets are
    # collected here so that downstream actions don't recompute the counts.
    split_stats = with_ids_df.groupBy("_piece").agg(
        F.min("_mark").alias("start"), F.count("_mark").alias("rows")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_piece")) - F.col("rows")
    split_offsets = split_stats.select(
        "_piece", (preceding_rows - F.col("start") + first).alias("_shift")
    )
    collected_offsets = with_ids_df.sparkSession.createDataFrame(
        split_offsets.toArrow(), split_offsets.schema
    )
    return (
        with_ids_df.join(F.broadcast(collected_offsets), "_piece")
        .withColumn(output_col, F.col("_mark") + F.col("_shift"))
        .drop("_piece", "_mark", "_shift")
    )


def with_global_row_number(
    df: DataFrame,
    order_by: SortKeys,
    output_col: str,
    first: int = 1,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Number all rows from ``first`` without gaps. Ties are broken arbitrarily."""
    return assign_row_numbers(
        salted_sort(df, order_by), output_col, first, scratch=scratch
    )


def filter_and_renumber(
    df: DataFrame,
    retained_df: DataFrame,
    number_col: str,
    first: int,
    scratch: ScratchDir,
    max_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Keep the rows whose unique ``number_col`` is in ``retained_df`` and renumber them in order from ``first``.

    The retained numbers form a bitmap, and a row's new number is ``first`` plus the count of set bits before
    its own. A bitmap of up to ``max_words`` 64-bit words is broadcast, so the rows are neither shuffled nor
    materialised. A larger one needs a shuffle join, followed by a rebalance to co-locate adjacent rows again.
    """
    word_index = F.shiftright(number_col, 6)
    bit_index = F.col(number_col).bitwiseAND(63).cast("int")
    bitmap_keys = {
        "_stretch": F.floor(word_index / _WORDS_PER_BLOCK),
        "_word": word_index,
    }
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    words_df = (
        retained_df.withColumns(bitmap_keys)
        .repartition("_stretch")
        .groupBy(*bitmap_keys)
        .agg(bitmask.alias("_bits"))
    )
    running_bit_count = F.sum(F.bit_count("_bits")).over(
        Window.partitionBy("_stretch").orderBy("_word")
    )
    bitmap = scratch.keep(words_df.withColumn("_through", running_bit_count))

    # A block (``_stretch``) spans four million numbers, so there is about one per task that assigned them.
    block_stats = bitmap.groupBy("_stretch").agg(
        F.max("_through").alias("rows"), F.count("*").alias("words")
    )
    block_sizes = block_stats.toArrow().sort_by("_stretch")
    row_counts = block_sizes["rows"].to_numpy()
    block_offsets = block_sizes.select(["_stretch"]).append_column(
        "_start", [first + row_counts.cumsum() - row_counts]
    )
    bitmap = bitmap.join(
        F.broadcast(df.sparkSession.createDataFrame(block_offsets)), "_stretch"
    )
    if block_sizes["words"].to_numpy().sum() <= max_words:
        joined_df = df.withColumns(bitmap_keys).join(
            F.broadcast(bitmap), list(bitmap_keys)
        )
    else:
        joined_df = (
            df.withColumns(bitmap_keys)
            .join(bitmap, list(bitmap_keys))
            .hint("rebalance", "_stretch")
        )

    shifted_bits = F.call_function("shiftrightunsigned", F.col("_bits"), bit_index)
    return (
        joined_df.where(shifted_bits.bitwiseAND(1) == 1)
        .withColumn(
            number_col, F.col("_start") + F.col("_through") - F.bit_count(shifted_bits)
        )
        .drop(*bitmap_keys, "_bits", "_through", "_start")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Compute ``row_number`` for groups that are too large for a single window partition."""
    numbered_df = with_global_row_number(df, [*keys, *order_by], "_position")
    return _renumber_within_groups(numbered_df, keys, output_col)


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group by descending ``value_col``, which must not be null. Ties share a rank and leave gaps."""
    numbered_df = with_global_row_number(df, [*keys, f"{value_col} desc"], "_position")
    ties_df = (
        numbered_df.groupBy(*keys, value_col)
        .agg(F.min("_position").alias("_shared"), F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )
    ranked_df = (
        skew_join(numbered_df, ties_df, [*keys, value_col], "left")
        .withColumn("_position", F.coalesce("_shared", "_position"))
        .drop("_shared")
    )
    return _renumber_within_groups(ranked_df, keys, output_col, starts_in=numbered_df)


def get_max_index(existing: DataFrame | None) -> int:
    """Return the maximum stored ``index``, or 0 if there is none."""
    return 0 if existing is None else existing.agg(F.max("index")).first()[0] or 0


def with_batch_index(df: DataFrame) -> DataFrame:
    """Set ``index`` to each record's 0-based position in its response."""
    return df.withColumn("index", F.col("pos").cast("bigint"))


def with_serial_index(
    df: DataFrame,
    existing: DataFrame | None = None,
    order_by: SortKeys = RESPONSE_ORDER,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Set ``index`` to an auto-incrementing sequence that continues from the maximum stored value."""
    return with_global_row_number(
        df, order_by, "index", get_max_index(existing) + 1, scratch
    )


def _renumber_within_groups(
    numbered_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    starts_in: DataFrame | None = None,
) -> DataFrame:
    group_offsets = (
        (starts_in or numbered_df)
        .groupBy(*keys)
        .agg(F.min("_position").alias("_start"))
    )
    return (
        skew_join(numbered_df, group_offsets, keys)
        .withColumn(output_col, F.col("_position") - F.col("_start") + 1)
        .drop("_position", "_start")
    )

"""Partition rows into size-balanced shards with a k-d tree, co-locating rows with similar metadata.

Each leaf is a shard. All nodes of a level are split at once, each at the exact weighted median of
its widest dimension. The median is computed with a range-partitioned sort and prefix sums, so
neither a node nor a skewed value ever has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quotehouse.functions.names import column
from quotehouse.llm.frames import with_exclusive_prefix_sum
from quotehouse.sources.scratch import materialize


def kd_tree_shards(
    df: DataFrame, dimensions: Sequence[str], target_bytes: int, size: str = "size"
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, where ``slot`` is the position in the shard by ``doc_id``.

    Pass only IDs, sizes and metadata, because the rows are sorted once per level. Nodes are halved until
    their share of the bytes is at most ``target_bytes``, so the shard count is a power of two. Each split
    is within half a row of the exact midpoint. Rows are never split, so a row larger than a shard's
    share leaves other shards empty. Identical texts may be assigned to different shards.

    The width of a dimension is its range if numeric and its distinct count otherwise, both relative
    to the whole table. Nulls sort first and NaNs last. Ties are broken by ``doc_id``, then by a hash
    of the row. A null or negative size counts as 0. Duplicate rows are preserved, and existing
    ``shard`` or ``slot`` columns are replaced.
    """
    df = df.drop("shard", "slot")
    numeric_flags = [
        isinstance(df.schema[name].dataType, NumericType) for name in dimensions
    ]
    coordinates = [
        column(name).cast("double" if is_numeric else "string")
        for name, is_numeric in zip(dimensions, numeric_flags)
    ]
    points = df.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("id"),
        F.xxhash64(*map(column, df.columns)).alias("digest"),
        F.greatest(F.col(size).cast("long"), F.lit(0)).alias("weight"),
        F.lit(0).alias("node"),
        *(value.alias(f"at_{axis}") for axis, value in enumerate(coordinates)),
    )
    points = materialize(points)
    widths = [
        _dimension_width(F.col(f"at_{axis}"), is_numeric)
        for axis, is_numeric in enumerate(numeric_flags)
    ]
    total_bytes, *global_widths = points.agg(F.sum("weight"), *widths).first()
    relative_widths = [
        width / (global_width or 1)
        for width, global_width in zip(widths, global_widths)
    ]
    for _ in range(levels_needed(total_bytes or 0, target_bytes)):
        points = _split_at_median(points, relative_widths)
    with_slots = with_exclusive_prefix_sum(
        points.select("row", "id", "digest", "node"),
        ["node"],
        ["id", "digest"],
        F.lit(1),
        "slot",
    )
    return with_slots.select("row.*", F.col("node").alias("shard"), "slot")


def levels_needed(total_bytes: int, target_bytes: int) -> int:
    """Return how many times ``total_bytes`` must be halved to be at most ``target_bytes``."""
    if target_bytes < 1:
        raise ValueError("The target must be at least one byte")
    return max(-(-total_bytes // target_bytes) - 1, 0).bit_length()


def _dimension_width(value: Column, is_numeric: bool) -> Column:
    if is_numeric:
        finite_value = F.when(F.abs(value) < float("inf"), value)
        return F.coalesce(F.max(finite_value) - F.min(finite_value), F.lit(0.0))
    return F.greatest(F.approx_count_distinct(value) - 1, F.lit(0))


def _split_at_median(points: DataFrame, widths: Sequence[Column]) -> DataFrame:
    """Assign each row of node n to child 2n or 2n + 1 by comparing its midpoint with the weighted median."""
    node_stats = points.groupBy("node").agg(
        F.sum("weight").alias("total"), F.array(*widths).alias("widths")
    )
    widest_axis = F.array_position("widths", F.array_max("widths")) - 1
    # Safe to broadcast: there is one row per node, which is fewer than the final shard count.
    splits = F.broadcast(node_stats.select("node", "total", widest_axis.alias("axis")))
    sort_keys = {
        f"along_{axis}": F.when(F.col("axis") == axis, F.col(f"at_{axis}"))
        for axis in range(len(widths))
    }
    with_offsets = with_exclusive_prefix_sum(
        points.join(splits, "node").withColumns(sort_keys),
        ["node"],
        [*sort_keys, "id", "digest"],
        F.col("weight"),
        "before",
    )
    is_upper_half = 2 * F.col("before") + F.col("weight") > F.col("total")
    return with_offsets.withColumn(
        "node", 2 * F.col("node") + is_upper_half.cast("int")
    ).select(points.columns)

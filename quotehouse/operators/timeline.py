"""Order-dependent operators for skewed time series, where one series may hold most of the rows.

A window partitioned by asset would send the largest asset to a single task. These operators
process a long series in two stages instead: first within short time slices, which distributes it
across the cluster, and then over the whole series, using only the few rows at the slice boundaries.
The size of the second stage depends on the time range, not on the data volume.

Slicing costs an extra shuffle, so each operator takes the ``is_long`` predicate from
:func:`long_series` and uses a plain window for the other series. Without it, all series are sliced.
A series must have at most one row per timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotehouse.functions import clock
from quotehouse.operators.joins import skew_join
from quotehouse.operators.selection import all_not_null

SLICE = timedelta(minutes=10)
SHORT_SERIES_ROWS = 2_000
MAX_UNSLICED_ROWS = 1_000_000
MAX_NAMED_SERIES = 1000


def long_series(
    df: DataFrame, key: str = "id", short_rows: int = SHORT_SERIES_ROWS
) -> Column:
    """Build a predicate matching the series with more than ``short_rows`` rows. Runs one small job.

    The predicate lists up to ``MAX_NAMED_SERIES`` of the longest series, so it can be pushed down to
    the scan. If an unlisted series could still be too long for one task, it matches all rows.
    """
    row_counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > short_rows)
    )
    longest = row_counts.orderBy(F.desc("count")).limit(MAX_NAMED_SERIES).collect()
    if len(longest) == MAX_NAMED_SERIES and longest[-1]["count"] > MAX_UNSLICED_ROWS:
        return F.lit(True)
    return (
        F.col(key).isNotNull() & F.col(key).isin([row[key] for row in longest])
        if longest
        else F.lit(False)
    )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: Column,
    offsets: Mapping[str, int],
    is_long: Column | None = None,
) -> DataFrame:
    """Add one column per offset with the lead (positive offset) or lag (negative offset) of ``value``."""
    max_lag = max(0, -min(offsets.values()))
    max_lead = max(0, *offsets.values())
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time)
    series_window = Window.partitionBy(*keys).orderBy(time)

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead(value, offset).over(window) for name, offset in offsets.items()
        }

    short_df, long_df = _split_short_and_long_series(df, time, is_long)
    row_number = F.row_number().over(slice_window)
    numbered_df = long_df.withColumns(
        {
            "_earlier": row_number - 1,
            "_later": F.count("*").over(_unbounded_window(slice_window)) - row_number,
        }
    )
    is_interior = (F.col("_earlier") >= max_lag) & (F.col("_later") >= max_lead)
    # Boundary rows also need their neighbours within the slice, so include those as context.
    is_near_boundary = F.least("_earlier", "_later") < max_lag + max_lead
    interior_df = numbered_df.withColumns(build_offset_columns(slice_window)).where(
        is_interior
    )
    boundary_df = (
        numbered_df.where(is_near_boundary)
        .withColumns(build_offset_columns(series_window))
        .where(~is_interior)
    )
    sliced_df = interior_df.unionByName(boundary_df).drop(
        "_slice", "_earlier", "_later"
    )
    return short_df.withColumns(build_offset_columns(series_window)).unionByName(
        sliced_df
    )


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    is_long: Column | None = None,
) -> DataFrame:
    """Find the maximal runs of consecutive rows with a null-safe equal ``value`` (gaps and islands).

    Returns the keys, ``value``, ``run_start``, ``run_end`` and ``run_rows``.
    """
    single_row_runs = df.select(
        *keys,
        value,
        F.col(time).alias("run_start"),
        F.col(time).alias("run_end"),
        F.lit(1).alias("run_rows"),
    )
    short_df, long_df = _split_short_and_long_series(
        single_row_runs, "run_start", is_long
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("run_start")
    row_number = F.row_number().over(slice_window)
    slice_runs = _merge_runs(long_df, [*keys, "_slice"], value).withColumns(
        {
            "_opens": row_number == 1,
            "_closes": row_number == F.count("*").over(_unbounded_window(slice_window)),
        }
    )
    is_boundary = F.col("_opens") | F.col("_closes")
    boundary_runs = _merge_runs(
        slice_runs.where(is_boundary), keys, value, may_continue=F.col("_opens")
    )
    interior_runs = slice_runs.where(~is_boundary).select(*boundary_runs.columns)
    return (
        _merge_runs(short_df, keys, value)
        .unionByName(interior_runs)
        .unionByName(boundary_runs)
    )


def with_sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    name: str,
    is_long: Column | None = None,
) -> DataFrame:
    """Number the rows of each series from 1 in time order."""
    slice_keys = [*keys, "_slice"]
    short_df, long_df = _split_short_and_long_series(df, time, is_long)
    preceding_rows = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("count")
    slice_offsets = (
        long_df.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, preceding_rows.alias("_earlier"))
    )
    row_number = F.row_number().over(Window.partitionBy(*slice_keys).orderBy(time))
    sliced_df = (
        long_df.join(slice_offsets, slice_keys)
        .withColumn(name, F.col("_earlier") + row_number)
        .drop("_slice", "_earlier")
    )
    return short_df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(time))
    ).unionByName(sliced_df)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at: str,
    time: str,
    tolerance: timedelta | None = None,
    is_long: Column | None = None,
) -> DataFrame:
    """Join each left row to the latest right row of the same series with ``time <= at``.

    The right columns are null if there is no match, or if the match is more than ``tolerance`` older
    than ``at``. ``is_long`` must be based on the row counts of both sides. If many left rows may share
    the same keys and timestamp, use :func:`asof_lookup`.
    """
    slice_keys = [*keys, "_slice"]
    payload_columns = [
        time,
        *(name for name in right.columns if name not in (*keys, time)),
    ]
    right_rows = right.select(
        *keys, F.col(time).alias("_time"), F.struct(*payload_columns).alias("_match")
    )
    left_rows = left.withColumn("_time", F.col(at))
    short_df, long_df = _split_short_and_long_series(
        left_rows.unionByName(right_rows, allowMissingColumns=True), "_time", is_long
    )

    # Carry the latest right row of the preceding slices forward into each slice that has left rows.
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward_df = (
        long_df.groupBy(*slice_keys)
        .agg(
            F.max("_match").alias("_last"),
            F.bool_or(F.col("_match").isNull()).alias("_asked"),
        )
        .withColumn("_match", F.last("_last", ignorenulls=True).over(preceding_slices))
        .where(F.col("_asked") & F.col("_match").isNotNull())
        .select(*slice_keys, F.col("_match")[time].alias("_time"), "_match")
    )
    forward_fill_window = (
        Window.partitionBy(*slice_keys)
        .orderBy("_time", F.col("_match").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_match = F.col("_found")
    if tolerance is not None:
        latest_match = F.when(
            latest_match[time] >= F.col(at) - clock.interval_literal(tolerance),
            latest_match,
        )
    return (
        long_df.unionByName(carried_forward_df, allowMissingColumns=True)
        .unionByName(short_df, allowMissingColumns=True)
        .withColumn(
            "_found", F.last("_match", ignorenulls=True).over(forward_fill_window)
        )
        .where(F.col("_match").isNull())
        .select(
            *left.columns, *(latest_match[name].alias(name) for name in payload_columns)
        )
    )


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at: str,
    time: str,
    tolerance: timedelta | None = None,
    is_long: Column | None = None,
) -> DataFrame:
    """Like :func:`asof_join`, but look up each distinct ``(keys, at)`` only once. Null keys never match."""
    lookup_keys = [*keys, at]
    distinct_lookups = (
        left.select(*lookup_keys).where(all_not_null(lookup_keys)).distinct()
    )
    return skew_join(
        left,
        asof_join(distinct_lookups, right, keys, at, time, tolerance, is_long),
        lookup_keys,
        "left",
    )


def _split_short_and_long_series(
    df: DataFrame, time: str, is_long: Column | None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into short and long series, adding the ``_slice`` column to the long ones."""
    is_long = F.lit(True) if is_long is None else is_long
    return df.where(~is_long), df.where(is_long).withColumn(
        "_slice", clock.floor_timestamp(time, SLICE)
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _merge_runs(
    runs: DataFrame, keys: Sequence[str], value: str, may_continue: Column | None = None
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("run_start")
    continues_run = F.col(value).eqNullSafe(F.lag(value).over(window))
    if may_continue is not None:
        continues_run &= may_continue
    return (
        runs.withColumn("_starts", ~continues_run)
        .withColumn(
            "_run",
            F.count_if("_starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_run", value)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_rows").alias("run_rows"),
        )
        .drop("_run")
    )

"""Approximate statistics computed from mergeable sketches to avoid shuffling raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from quotehouse import schemas
from quotehouse.functions.clock import utc_date
from quotehouse.functions.measures import is_finite
from quotehouse.sources.tables import Table

DAILY_SKETCH_SCHEMA = StructType(
    schemas.required(day=schemas.DATE, assets=BinaryType())
)

# 2**14 registers give a standard error of 0.8% in 16 kB.
_HLL_PRECISION = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUANTILE_ACCURACY = 1000
_MERGE_TASKS = 256


def get_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the daily sketch table. Sketches are mergeable, so those for new quotes can be appended."""
    return Table(spark, path, DAILY_SKETCH_SCHEMA)


def build_daily_asset_sketches(quotes: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each day's asset ids."""
    # Hash the id first, because the sketch ignores empty strings.
    return quotes.groupBy(utc_date().alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("id"), _HLL_PRECISION).alias("assets")
    )


def estimate_active_assets(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct asset count per day and over a trailing 30-day window."""
    daily_sketches = sketches.groupBy("day").agg(
        F.hll_union_agg("assets").alias("assets")
    )
    window_30d = Window.orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    return daily_sketches.select(
        "day",
        F.hll_sketch_estimate("assets").alias("assets_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("assets").over(window_30d)).alias(
            "assets_30d"
        ),
    )


def estimate_change_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate the daily 5th, 50th and 95th percentiles of the 24-hour change, within 0.1% rank error."""
    estimates = F.percentile_approx(
        "changepercent24hr", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        quotes.where(is_finite("changepercent24hr"))
        .groupBy(utc_date().alias("day"))
        .agg(
            F.count("*").alias("quotes"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_most_quoted_assets(
    quotes: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every asset with more than ``min_share`` of the rows, and none with less than half that share.

    The frequent-items sketch is sized to keep its error below a tenth of ``min_share``. Partial
    sketches are merged in two stages, so that no single task receives them all.
    """
    max_items_tracked = int(40 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = (
        quotes.withColumn("merger", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("id"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an invalid sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    estimated_counts = merged_sketch.select(
        F.inline(top_items).alias("id", "estimated_rows"), "total_rows"
    )
    return estimated_counts.where(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows")
    )

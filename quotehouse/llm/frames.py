"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotehouse.sources.scratch import materialize

T = TypeVar("T")


class PortableBroadcast(Generic[T]):
    """Broadcast variable serialised with cloudpickle, so the value's class definition ships with it."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> T:
        return cloudpickle.loads(self._pickled.value)


def select_texts_with_id(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` from the rows with a non-null id."""
    with_id = docs.where(F.col("doc_id").isNotNull())
    return with_id.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string"),
        *extra_cols,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it collides with no column of ``df``, ignoring case."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition by the first column if ``df`` has too few partitions to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= cores
        else df.repartition(cores, df.columns[0])
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over preceding rows with the same keys. Keys must be non-null.

    To handle skewed keys, rows are range-partitioned, summed within each partition, and offset by
    the totals of the preceding partitions. The partitions are materialised because their boundaries
    are sampled and would change if the plan were recomputed.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    sliced = materialize(
        partitioned.withColumns(
            {"_slice": F.spark_partition_id(), "_weight": weight.cast("long")}
        )
    )
    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    totals = sliced.groupBy("_slice", *keys).agg(F.sum("_weight").alias("_total"))
    offsets = totals.select(
        "_slice",
        *keys,
        (F.sum("_total").over(offset_window) - F.col("_total")).alias("_shift"),
    )
    return (
        sliced.withColumn(
            output_col, F.sum("_weight").over(local_window) - F.col("_weight")
        )
        .join(offsets, ["_slice", *keys])
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop("_slice", "_weight", "_shift")
    )

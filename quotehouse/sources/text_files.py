"""Sorted text exports that round-trip losslessly.

Files are written as JSON Lines. Unlike CSV, the format distinguishes nulls from empty strings and
stays splittable when values contain line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse.functions.ordering import SortKeys
from quotehouse.operators.numbering import assign_row_numbers, salted_sort


def write_sorted(df: DataFrame, path: str, order_by: SortKeys) -> None:
    """Write ``df`` to a new directory, globally sorted by ``order_by`` across files in part number order."""
    salted_sort(df, order_by).write.json(path, ignoreNullFields=False)


def read_in_file_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export and add a 1-based ``position`` column that numbers its lines in part number order."""
    df = spark.read.schema(schema).json(path, mode="FAILFAST")
    # Part numbers can exceed their five-digit padding, so compare them numerically.
    part_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    file_split = F.struct(
        part_number.alias("part"), "_metadata.file_name", "_metadata.file_block_start"
    )
    return assign_row_numbers(df, "position", piece=file_split)

"""Export the quote history as sorted text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quotehouse import schemas
from quotehouse.operators.columns import cast_columns, timestamp_to_text
from quotehouse.sources import text_files

# Timestamp strings are fixed-width, so lexicographic order matches chronological order.
EXPORT_ORDER = ("id", "timestamp desc", "priceusd desc", "index", "name", "explorer")
EXPORT_SCHEMA = StructType(
    [
        StructField(
            field.name, schemas.TEXT if field.name == "timestamp" else field.dataType
        )
        for field in schemas.STORED_QUOTE
    ]
)


def export_history(quotes: DataFrame, path: str) -> None:
    """Write all rows to a new directory at ``path``, sorted by asset and then by timestamp descending."""
    text_files.write_sorted(timestamp_to_text(quotes), path, EXPORT_ORDER)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, adding each row's ``position`` in the files and its raw timestamp string as ``stamp_text``."""
    exported = text_files.read_in_file_order(spark, path, EXPORT_SCHEMA)
    return cast_columns(
        exported.withColumn("stamp_text", F.col("timestamp")),
        {"timestamp": schemas.TIMESTAMP},
    )

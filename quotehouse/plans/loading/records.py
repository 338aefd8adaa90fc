"""Transformations shared by the loads: parse responses into typed, validated quote rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.functions import json_values as json
from quotehouse.operators import columns, envelopes, numbering
from quotehouse.operators.columns import ERROR_COLUMN, CastMode, OnError
from quotehouse.operators.reshape import flatten_nested
from quotehouse.sources.tables import Table, partition_by_day

log = logging.getLogger(__name__)

RECORD_KEY = ("request_id", "fetched_at", "pos")


@dataclass(frozen=True)
class LoadReport:
    """Counts of the rows a load wrote to its target and the entries it rejected."""

    target: str
    loaded: int
    set_aside: int

    def logged(self) -> LoadReport:
        log.info(
            "Loaded %d rows into %s and set %d aside",
            self.loaded,
            self.target,
            self.set_aside,
        )
        return self


def get_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for responses and records that can't be loaded."""
    return Table(
        spark, path, schemas.QUARANTINED, partition_by_day("fetched_at", "fetch_date")
    )


def unique_bodies(responses: DataFrame) -> DataFrame:
    """Return ``request_id, fetched_at, body`` with duplicate responses removed."""
    return envelopes.deduplicate_responses(
        responses.select("request_id", "fetched_at", "body")
    )


def deduplicate_and_sort_responses(responses: DataFrame) -> DataFrame:
    """Like :func:`unique_bodies`, but sorted by fetch time and request id. One shuffle serves both steps."""
    sort_keys = ["fetched_at", "request_id"]
    partitioned = responses.select(*sort_keys, "body").repartitionByRange(*sort_keys)
    return partitioned.dropDuplicates(sort_keys).sortWithinPartitions(*sort_keys)


def typed_records(
    responses: DataFrame, mode: CastMode = "lenient", keep_raw: bool = True
) -> DataFrame:
    """Parse every record into the quote columns, tagging invalid records in ``_error``.

    An unparseable response yields one tagged row with a null ``pos``. With ``keep_raw``, tagged
    rows include the body, or the record re-serialized as JSON, so valid bodies are parsed only once.
    This step needs no shuffle, so it preserves the order of the responses.
    """
    bodies = responses.select("request_id", "fetched_at", "body")
    parsed = envelopes.parse_envelopes(bodies, on_error="tag", keep_raw=keep_raw)
    records = envelopes.explode_records(parsed, keep_errors=True).withColumn(
        "sent", F.col("record")
    )
    fields = columns.with_snapshot_timestamp(
        envelopes.extract_fields(records, schemas.FEED_FIELDS, on_error="tag")
    )
    typed = columns.cast_columns(fields, schemas.QUOTE_TYPES, mode, on_error="tag")
    if not keep_raw:
        return columns.enforce_schema(typed, schemas.QUOTE, "tag", keep=RECORD_KEY)
    validated = columns.enforce_schema(
        typed, schemas.QUOTE, "tag", keep=[*RECORD_KEY, "body", "raw", "sent"]
    )
    record_json = F.coalesce("raw", json.serialize_object(F.col("sent")), F.lit("null"))
    raw = F.when(F.col("pos").isNull(), F.col("body")).otherwise(record_json)
    return validated.withColumn(
        "raw", F.when(F.col(ERROR_COLUMN).isNotNull(), raw)
    ).drop("body", "sent")


def to_quarantine_rows(records: DataFrame) -> DataFrame:
    """Convert the error-tagged rows from :func:`typed_records` to the quarantine schema."""
    trusted_id = F.when(F.col("reason") != "key_clash", F.col("id"))
    return (
        columns.rejected(records)
        .withColumn("id", trusted_id)
        .select(*schemas.QUARANTINED.names)
    )


def build_load_report(records: DataFrame, target: str) -> LoadReport:
    """Count valid and rejected rows in one pass."""
    has_error = F.col(ERROR_COLUMN).isNotNull()
    return LoadReport(
        target, *records.agg(F.count_if(~has_error), F.count_if(has_error)).first()
    ).logged()


def ingest_snapshots(
    responses: DataFrame,
    record_schema: StructType | None = None,
    index: Literal["batch", "serial"] | None = None,
    existing: DataFrame | None = None,
    on_error: OnError = "fail",
) -> DataFrame:
    """Convert responses to rows for any sink: the record key, ``index`` and the quote columns.

    ``index`` is the record's position in its response (``batch``), a sequence number that continues
    from ``existing`` and also counts rejected records (``serial``), or omitted (``None``).

    Parsing is faster with a ``record_schema`` that uses the feed's exact key names and string types
    for numbers. Use it only if the feed conforms: a key with different casing is treated as missing.
    """
    if record_schema is None:
        records = typed_records(responses, keep_raw=False)
    else:
        records = _parse_records_with_schema(responses, record_schema)
    if on_error == "fail":
        records = columns.validate_rows(records, F.col(ERROR_COLUMN), "fail").drop(
            ERROR_COLUMN
        )
    else:
        records = records.where(F.col("pos").isNotNull())
    if index == "batch":
        return numbering.with_batch_index(records)
    if index == "serial":
        return numbering.with_serial_index(records, existing)
    if index is not None:
        raise ValueError(f"index must be 'batch', 'serial' or None, got {index!r}")
    return records


def _parse_records_with_schema(
    responses: DataFrame, record_schema: StructType
) -> DataFrame:
    parsed = envelopes.parse_envelopes(responses, record_schema, on_error="tag")
    records = envelopes.explode_records(parsed, keep_errors=True).select(
        *RECORD_KEY, ERROR_COLUMN, "record.*"
    )
    flattened = columns.with_snapshot_timestamp(
        flatten_nested(records, skip=["tokens"])
    )
    normalized = columns.drop_by_prefix(columns.lowercase_columns(flattened), "tokens.")
    types = {
        name: data_type
        for name, data_type in schemas.QUOTE_TYPES.items()
        if name in normalized.columns
    }
    return columns.enforce_schema(
        columns.cast_columns(normalized, types), schemas.QUOTE, "tag", RECORD_KEY
    )

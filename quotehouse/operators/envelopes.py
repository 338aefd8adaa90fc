"""Parse landed API responses into one row per record.

A response body is a JSON object whose ``data`` array holds the records. By default each record
is parsed as a string-to-string map, which accepts any key, casing and value and takes one pass
of Spark's JSON reader. Given a struct schema, records are parsed as structs instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from quotehouse.functions import json_values as json
from quotehouse.operators.columns import (
    ERROR_COLUMN,
    OnError,
    filter_valid_rows,
    validate_rows,
)

READABLE_OUTCOMES = ("ok", "empty")

# ``from_json`` ignores trailing content after the first value, so a body is parsed as the first element
# of a two-element array. If this sentinel is parsed as the second, the body was one complete JSON value.
_END_SENTINEL = "_end_of_body"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one row per ``request_id``. Duplicates are combined map-side, before the shuffle."""
    return responses.dropDuplicates(["request_id"])


def parse_envelopes(
    df: DataFrame,
    record_schema: DataType = json.STRING_MAP,
    record_path: str = "data",
    on_error: OnError = "fail",
    *,
    marked: bool = False,
    keep_raw: bool = False,
) -> DataFrame:
    """Parse ``body`` into a ``records`` array and an ``outcome`` status.

    The outcome is ``ok``, ``empty`` (the array is empty or null), or one of the errors
    ``no_body``, ``not_json``, ``no_data`` and ``data_not_list``. A record that isn't an object is
    null. ``body`` is kept only for errors, so that it isn't copied to every record downstream.

    With ``marked``, map values carry JSON type markers (see :mod:`quotehouse.functions.json_values`).
    With ``keep_raw``, the ``raw`` array holds the JSON of the elements that are neither objects nor null.
    A body with no such elements is parsed only once.
    """

    def preprocess_json(text: Column) -> Column:
        if marked:
            return json.add_type_markers(text)
        return json.quote_decimals(text) if record_schema == json.STRING_MAP else text

    def parse_record(element: Column) -> Column:
        return F.when(
            json.is_object(element),
            json.parse_strict_json(
                preprocess_json(json.value_text(element)), record_schema
            ),
        )

    body = F.col("body")
    text = F.col("_text")
    data = F.col("_entry.value")
    parsed_df = _with_column_evaluated_once(df, "_text", preprocess_json(body))
    parsed_df = _with_column_evaluated_once(
        parsed_df, "_parts", _parse_envelope(text, record_path, record_schema)
    )
    parts = F.col("_parts")
    is_complete = (F.size(parts) == 2) & (
        F.get(parts, 1)[_END_SENTINEL] == _END_SENTINEL
    )
    parsed_df = _diagnose_unparsed_bodies(
        parsed_df.withColumn(
            "records", F.when(is_complete, F.get(parts, 0)[record_path])
        ),
        record_path,
    )
    records = F.col("records")
    outcome = F.col("outcome")
    parsed_df = parsed_df.withColumn(
        "records", F.coalesce(records, F.transform(json.elements(data), parse_record))
    )
    if keep_raw:
        non_objects = F.transform(
            json.elements(data),
            lambda value: F.when(
                ~json.is_object(value), json.strip_type_markers(value)
            ),
        )
        parsed_df = parsed_df.withColumn("raw", F.coalesce(non_objects, F.array()))
    classified_df = parsed_df.withColumn(
        "outcome",
        F.when(F.size(records) > 0, "ok")
        .when(records.isNotNull(), "empty")
        .when(body.isNull(), "no_body")
        .when(~F.col("_is_json"), "not_json")
        .when(F.col("_entry").isNull(), "no_data")
        .when(data.isNull(), "empty")
        .otherwise("data_not_list"),
    ).drop("_text", "_parts", "_is_json", "_entry")
    is_unreadable = ~outcome.isin(*READABLE_OUTCOMES)
    return validate_rows(
        classified_df.withColumn("body", F.when(is_unreadable, body)),
        F.when(is_unreadable, outcome),
        on_error,
    )


def explode_records(df: DataFrame, keep_errors: bool = False) -> DataFrame:
    """Explode ``records`` into one row per ``record``, with its 0-based position in ``pos``.

    With ``keep_errors``, a response tagged with an error is kept as one row with a null ``pos``.
    """
    array_columns = [name for name in ("records", "raw") if name in df.columns]
    passthrough_columns = [
        name for name in df.columns if name not in (*array_columns, "outcome")
    ]
    exploded_df = df.select(
        *passthrough_columns,
        F.posexplode_outer(F.arrays_zip(*array_columns)).alias("pos", "_element"),
    )
    keep_condition = F.col("pos").isNotNull()
    if keep_errors:
        keep_condition |= F.col(ERROR_COLUMN).isNotNull()
    return (
        exploded_df.where(keep_condition)
        .select(*passthrough_columns, "pos", "_element.*")
        .withColumnRenamed("records", "record")
    )


def extract_feed_records(responses: DataFrame, marked: bool = False) -> DataFrame:
    """Return the records of all readable responses as ``request_id, fetched_at, pos, record``."""
    envelopes = parse_envelopes(
        responses.select("request_id", "fetched_at", "body"),
        on_error="tag",
        marked=marked,
    )
    return explode_records(envelopes).select(
        "request_id", "fetched_at", "pos", "record"
    )


def extract_fields(
    records: DataFrame, names: Iterable[str], on_error: OnError = "fail"
) -> DataFrame:
    """Replace the ``record`` map with one column per lower-case name, matching keys case-insensitively.

    A record is invalid if it isn't an object (``not_object``) or has two keys that differ
    only in case (``key_clash``).
    """
    record, keys = F.col("record"), F.col("_keys")
    # Reverse the keys so that, for an exact duplicate key, the first match is its last value.
    with_keys_df = _with_column_evaluated_once(
        records, "_keys", F.reverse(F.transform(F.map_keys(record), F.lower))
    )
    distinct_key_count = F.size(F.array_distinct(keys))
    has_key_clash = (distinct_key_count < F.size(keys)) & (
        distinct_key_count < F.size(F.array_distinct(F.map_keys(record)))
    )
    error = F.when(record.isNull(), "not_object").when(has_key_clash, "key_clash")

    values = F.map_values(record)
    key_count = F.size(keys)
    field_columns = {
        name: F.get(values, key_count - F.array_position(keys, name).cast("int"))
        for name in names
    }
    return (
        validate_rows(with_keys_df, error, on_error)
        .withColumns(field_columns)
        .drop("record", "_keys")
    )


def extract_records_with_id(
    responses: DataFrame, names: Iterable[str] = (), marked: bool = False
) -> DataFrame:
    """Return ``request_id, fetched_at, pos, id`` and the named fields of each valid record with an id."""
    fields_df = extract_fields(
        extract_feed_records(responses, marked), ["id", *names], on_error="tag"
    )
    with_id_df = filter_valid_rows(fields_df).where(F.col("id").isNotNull())
    return (
        with_id_df.withColumn("id", json.value_text(F.col("id")))
        if marked
        else with_id_df
    )


def _parse_envelope(text: Column, record_path: str, record_type: DataType) -> Column:
    envelope_schema = (
        StructType()
        .add(record_path, ArrayType(record_type))
        .add(_END_SENTINEL, StringType())
    )
    return json.parse_strict_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"{_END_SENTINEL}"}}]')),
        ArrayType(envelope_schema),
    )


def _diagnose_unparsed_bodies(parsed_df: DataFrame, record_path: str) -> DataFrame:
    """Re-parse the few bodies whose ``records`` is null, adding ``_is_json`` and ``_entry``."""
    values = F.col("_values")
    wrapped_body = F.concat(
        F.lit("["), json.add_type_markers(F.col("body")), F.lit(f',"{_END_SENTINEL}"]')
    )
    is_json = ((F.size(values) == 2) & (F.get(values, 1) == _END_SENTINEL)).eqNullSafe(
        True
    )
    entry = F.get(
        F.filter(json.members(F.get(values, 0)), lambda e: e["key"] == record_path), 0
    )
    return (
        parsed_df.withColumn(
            "_values", F.when(F.col("records").isNull(), json.elements(wrapped_body))
        )
        .withColumns({"_is_json": is_json, "_entry": F.when(is_json, entry)})
        .drop("_values")
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but a
    generator acts as an optimisation barrier.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))

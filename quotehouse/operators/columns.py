"""Row-level transformations that convert flat records into rows of a typed table.

The validation functions share one convention. With ``on_error="fail"``, an invalid row raises when
the result is evaluated. With ``on_error="tag"``, the row is kept and the ``_error`` column records
the first rule that it failed, so that the caller can quarantine it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType

from quotehouse.functions import clock, parsing
from quotehouse.functions.measures import finite_or_null
from quotehouse.functions.names import column

ERROR_COLUMN = "_error"
OnError = Literal["fail", "tag"]
CastMode = Literal["lenient", "strict"]


def validate_rows(df: DataFrame, error_message: Column, on_error: OnError) -> DataFrame:
    """Fail on or tag the rows for which ``error_message`` is not null."""
    if on_error == "tag":
        return df.withColumn(
            ERROR_COLUMN,
            (
                F.coalesce(ERROR_COLUMN, error_message)
                if ERROR_COLUMN in df.columns
                else error_message
            ),
        )
    if on_error == "fail":
        # Use a generator: Catalyst would prune an unused column, and push a filter down to rows that a join drops.
        assertion = F.when(error_message.isNull(), 0).otherwise(
            F.raise_error(F.concat(F.lit("Bad row: "), error_message))
        )
        return df.withColumn("_checked", F.explode_outer(F.array(assertion))).drop(
            "_checked"
        )
    raise ValueError(f"on_error must be 'fail' or 'tag', got {on_error!r}")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no error, dropping the error column."""
    return df.where(F.col(ERROR_COLUMN).isNull()).drop(ERROR_COLUMN)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with the error column renamed to ``reason``."""
    return df.where(F.col(ERROR_COLUMN).isNotNull()).withColumnRenamed(
        ERROR_COLUMN, "reason"
    )


def propagate_group_errors(df: DataFrame, key: str) -> DataFrame:
    """Propagate the error and ``pos`` of each group's first invalid row to every row in the group.

    Intended for rows derived from a single input row, such as one response or one call.
    """
    positioned_error = F.when(
        F.col(ERROR_COLUMN).isNotNull(), F.struct("pos", ERROR_COLUMN)
    )
    first_error = F.min(positioned_error).over(Window.partitionBy(key))
    return df.withColumns(
        {"refused_at": first_error["pos"], ERROR_COLUMN: first_error[ERROR_COLUMN]}
    )


def with_snapshot_timestamp(
    df: DataFrame, at: str | datetime = "fetched_at"
) -> DataFrame:
    """Set ``timestamp`` from a column or a UTC datetime, replacing any existing column of that name."""
    value = column(at) if isinstance(at, str) else clock.timestamp_literal(at)
    other_columns = [column(name) for name in df.columns if name.lower() != "timestamp"]
    return df.select(*other_columns, value.alias("timestamp"))


def timestamp_to_text(df: DataFrame, name: str = "timestamp") -> DataFrame:
    """Format a timestamp column as a string that round-trips losslessly through :func:`cast_columns`."""
    return df.withColumn(name, clock.stamp_text(name))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names. Raises ``ValueError`` if this would produce duplicates."""
    names = [name.lower() for name in df.columns]
    name_counts = Counter(names)
    duplicates = [name for name in df.columns if name_counts[name.lower()] > 1]
    if duplicates:
        raise ValueError(f"Column names differ only in case: {', '.join(duplicates)}")
    return df.toDF(*names)


def drop_by_prefix(df: DataFrame, prefix: str = "tokens.") -> DataFrame:
    """Drop the columns whose name starts with ``prefix``."""
    return df.select(
        *(column(name) for name in df.columns if not name.startswith(prefix))
    )


def cast_columns(
    df: DataFrame,
    types: Mapping[str, DataType | str],
    mode: CastMode = "lenient",
    on_error: OnError = "fail",
) -> DataFrame:
    """Cast the named columns to the given types; other columns pass through.

    ``lenient`` converts unparseable strings to null and truncates plain decimals cast to integers.
    ``strict`` treats both as errors. Neither depends on the session's ANSI mode or time zone.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError(f"mode must be 'lenient' or 'strict', got {mode!r}")
    source_types = dict(df.dtypes)
    target_types = {name: _type_name(data_type) for name, data_type in types.items()}
    casts = {
        name: _cast_text(column(name).cast("string"), data_type, mode)
        for name, data_type in target_types.items()
        if source_types[name] != data_type
    }
    if mode == "lenient":
        return df.withColumns(casts)
    not_null_flags = {
        f"_given_{index}": column(name).isNotNull() for index, name in enumerate(casts)
    }
    errors = [
        F.when(F.col(flag) & column(name).isNull(), f"unreadable {name}")
        for flag, name in zip(not_null_flags, casts)
    ]
    return validate_rows(
        df.withColumns(not_null_flags | casts), _first_error(errors), on_error
    ).drop(*not_null_flags)


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace floating-point NaN and the exact string ``nan`` with null. The string ``NaN`` and infinities are kept."""
    cleaned = {}
    for name in df.columns if columns is None else columns:
        data_type = df.schema[name].dataType
        value = column(name)
        if isinstance(data_type, (DoubleType, FloatType)):
            cleaned[name] = F.when(~F.isnan(value), value)
        elif isinstance(data_type, StringType):
            cleaned[name] = F.when(value != "nan", value)
    return df.withColumns(cleaned)


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities in double columns with null, since not every database can store them."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, data_type in df.dtypes
            if data_type == "double"
        }
    )


def enforce_schema(
    df: DataFrame,
    schema: StructType,
    on_error: OnError = "fail",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Project rows onto ``schema`` and validate that non-nullable columns are not null.

    The result has the ``keep`` columns followed by the schema's columns, in schema order. Extra columns
    are dropped and missing ones are filled with null. A row's error is the name of its first null required
    column. Column types must already match the schema; nothing is cast implicitly.
    """
    source_types = dict(df.dtypes)
    projection = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if source_types.get(field.name, expected_type) != expected_type:
            raise TypeError(
                f"Column {field.name} is {source_types[field.name]}, not {expected_type}"
            )
        value = (
            column(field.name)
            if field.name in source_types
            else F.lit(None).cast(field.dataType)
        )
        projection.append(value.alias(field.name))
    error_columns = (
        [ERROR_COLUMN] if on_error == "tag" and ERROR_COLUMN in source_types else []
    )
    errors = [F.when(column(f.name).isNull(), f.name) for f in schema if not f.nullable]
    return validate_rows(
        df.select(*keep, *projection, *error_columns), _first_error(errors), on_error
    )


def _first_error(errors: list[Column]) -> Column:
    return F.coalesce(*errors, F.lit(None).cast("string"))


def _type_name(data_type: DataType | str) -> str:
    name = data_type if isinstance(data_type, str) else data_type.simpleString()
    return "timestamp_ntz" if name == "timestamp" else name


def _cast_text(text: Column, data_type: str, mode: CastMode) -> Column:
    if data_type in ("int", "bigint"):
        parse = parsing.parse_integer if mode == "strict" else parsing.parse_whole_part
        return parse(text, data_type)
    if data_type == "double":
        return parsing.parse_double(text)
    if data_type == "timestamp_ntz":
        return parsing.parse_timestamp(text)
    return text.try_cast(data_type)

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.operators import columns
from tests.support import at, make_df, rows_of

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = at("2025-03-09 02:30")
CONTRACT = StructType(
    schemas.required(id=schemas.TEXT, rank=schemas.INT)
    + schemas.optional(price=schemas.DOUBLE)
)


def test_snapshot_timestamp_replaces_existing_column_case_insensitively(spark):
    df = make_df(
        spark, [("own", at("2025-01-01"))], "TimeStamp string, fetched_at timestamp_ntz"
    )
    assert columns.with_snapshot_timestamp(df).columns == ["fetched_at", "timestamp"]
    assert rows_of(
        columns.with_snapshot_timestamp(df, DST_GAP_TIMESTAMP).select("timestamp")
    ) == [(DST_GAP_TIMESTAMP,)]


def test_timestamp_round_trips_through_string(any_session):
    df = make_df(
        any_session,
        [(at("2025-07-28 00:00:01.120000"),), (DST_GAP_TIMESTAMP,)],
        "timestamp timestamp_ntz",
    )
    string_df = columns.timestamp_to_text(df)
    assert rows_of(string_df) == [
        ("2025-03-09 02:30:00.000000",),
        ("2025-07-28 00:00:01.120000",),
    ]
    assert rows_of(
        columns.cast_columns(string_df, {"timestamp": "timestamp"}, "strict")
    ) == rows_of(df)


def test_only_nested_token_columns_are_dropped(spark):
    df = spark.range(1).select(
        *(F.lit(1).alias(name) for name in ("Tokens.1", "tokens", "tokensCount", "m.A"))
    )
    assert columns.drop_by_prefix(columns.lowercase_columns(df)).columns == [
        "tokens",
        "tokenscount",
        "m.a",
    ]


def test_rejects_column_names_that_differ_only_in_case(spark):
    with pytest.raises(ValueError, match="priceUsd, PRICEUSD"):
        columns.lowercase_columns(
            spark.range(1).select(
                F.lit(1).alias("priceUsd"), F.lit(2).alias("PRICEUSD")
            )
        )


def test_lenient_and_strict_casts(any_session):
    df = make_df(
        any_session,
        [("7", "a"), ("7.9", "b"), ("x", "c"), (None, "d")],
        "rank string, id string",
    )
    assert rows_of(columns.cast_columns(df, {"rank": "int"})) == [
        (None, "c"),
        (None, "d"),
        (7, "a"),
        (7, "b"),
    ]
    tagged_df = columns.cast_columns(df, {"rank": "int"}, "strict", "tag")
    assert dict(
        rows_of(columns.rejected(tagged_df).select("id", "reason"))
    ) == dict.fromkeys("bc", "unreadable rank")
    with pytest.raises(Exception, match="unreadable rank"):
        columns.cast_columns(df, {"rank": "int"}, "strict").collect()


def test_only_nan_and_exact_nan_string_become_null(spark):
    df = make_df(
        spark,
        [(1, math.nan, "nan"), (2, math.inf, "NaN"), (3, 0.0, "nano")],
        "n int, x double, s string",
    )
    assert rows_of(columns.nan_to_null(df)) == [
        (1, None, None),
        (2, math.inf, "NaN"),
        (3, 0.0, "nano"),
    ]


def test_enforce_schema_reorders_drops_and_adds_columns(spark):
    result_df = columns.enforce_schema(
        make_df(spark, [(1, "x", "a")], "rank int, unknown string, id string"), CONTRACT
    )
    assert result_df.columns == ["id", "rank", "price"]
    assert rows_of(result_df) == [("a", 1, None)]


def test_enforce_schema_reports_first_null_required_column(spark):
    df = make_df(spark, [(None, None), ("a", None), ("b", 1)], "id string, rank int")
    tagged_df = columns.enforce_schema(df, CONTRACT, "tag")
    assert rows_of(tagged_df.select(columns.ERROR_COLUMN)) == [
        (None,),
        ("id",),
        ("rank",),
    ]


def test_enforce_schema_validates_even_when_all_columns_are_pruned(spark):
    with pytest.raises(Exception, match="Bad row: rank"):
        columns.enforce_schema(
            make_df(spark, [("a", None)], "id string, rank int"), CONTRACT
        ).count()


def test_enforce_schema_does_not_cast_implicitly(spark):
    with pytest.raises(TypeError, match="rank is string"):
        columns.enforce_schema(
            make_df(spark, [("a", "1")], "id string, rank string"), CONTRACT
        )

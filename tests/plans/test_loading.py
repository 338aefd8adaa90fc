"""Tests for load behaviour beyond the returned rows: quarantine, index assignment and idempotency."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.compute as pc
import pytest
from pyspark.sql.types import StructType

from quotehouse import schedule, schemas
from quotehouse.functions.json_values import STRING_MAP
from quotehouse.plans.loading import daily_run, migration, records, sql
from quotehouse.sources import datasets, jdbc
from quotehouse.sources.feed import FeedConfig
from quotehouse.sources.tables import Table, quote_table
from tests.support import (
    assert_results_equal,
    at,
    get_executed_plan,
    make_quote,
    make_quotes_df,
    record,
    make_response,
    make_responses_df,
    rows_of,
    run_sql,
)

NULL_NAME_RECORD = record("nameless", name=None, links={"site": "x"})
LANDED_RESPONSES = [
    make_response("late", "2025-01-02", [record("c"), record("d", priceUsd="N/A")]),
    make_response("early", "2025-01-01", [record("a"), NULL_NAME_RECORD, record("b")]),
    make_response("broken", "2025-01-01", "<html>", 502),
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return quote_table(spark, str(tmp_path / "quotes"))


@pytest.fixture
def quarantine(spark, tmp_path) -> Table:
    return records.get_quarantine_table(spark, str(tmp_path / "quarantine"))


def test_valid_body_is_parsed_once_and_rejects_keep_raw_json(spark):
    duplicate_keys_json = '{"id":"a","ID":"b\\n\\"","id":null,"rank":1e3,"x":{"y":[1,"{"]},"note":"[unclosed"}'
    other_elements = ["5.0", '"{}"', '[{"a":"b"}]', "null", "{}"]
    bodies = [
        f'{{"data":[{",".join(elements)}]}}'
        for elements in (
            [duplicate_keys_json, "null"],
            [duplicate_keys_json, *other_elements],
        )
    ]
    typed_df = records.typed_records(
        make_responses_df(
            spark, [make_response(body, "2025-01-01", body) for body in bodies]
        )
    )
    expected_raw = duplicate_keys_json.replace("1e3", '"1e3"')
    assert (
        get_executed_plan(typed_df).count(
            "from_json(ArrayType(StructType(StructField(data"
        )
        == 1
    )
    assert [row.raw for row in typed_df.collect()] == [
        expected_raw,
        "null",
        expected_raw,
        *other_elements,
    ]


def test_explicit_schema_gives_same_rows_for_well_formed_feed(spark):
    feed_schema = StructType(
        schemas.optional(**dict.fromkeys(record("a"), schemas.TEXT), Tokens=STRING_MAP)
    )
    responses_df = make_responses_df(spark, LANDED_RESPONSES[:1])
    assert_results_equal(
        records.ingest_snapshots(responses_df, feed_schema, "serial"),
        records.ingest_snapshots(responses_df, index="serial"),
    )
    with pytest.raises(Exception, match="Bad row: name"):
        records.ingest_snapshots(
            make_responses_df(spark, LANDED_RESPONSES[:2]), feed_schema
        ).collect()


def test_initialize_table_rejects_null_required_field_and_is_idempotent(
    spark, tmp_path
):
    data_dir = str(tmp_path / "data")
    valid_quote = make_quote("2025-01-01", "a", None)
    with pytest.raises(Exception, match="Bad row: rank"):
        migration.initialize_table(
            spark,
            data_dir,
            make_quotes_df(spark, [valid_quote, valid_quote | {"rank": None}]),
        )
    for _ in range(2):
        assert (
            migration.initialize_table(
                spark, data_dir, make_quotes_df(spark, [valid_quote])
            )
            .read()
            .count()
            == 1
        )
    assert datasets.list_tables(spark, data_dir) == ["asset_quotes"]


def test_daily_run_backfills_missed_days_without_duplicates(spark, tmp_path):
    def transport(_url, _timeout, request):
        return 200, json.dumps(
            {
                "data": [
                    {"id": request["request_id"], "rank": 1, "symbol": "S", "name": "N"}
                ]
            }
        )

    feed = FeedConfig("made-up", transport=transport, tasks=2)
    data_dir = str(tmp_path / "data")
    requests_df = schedule.build_daily_requests(
        spark, "https://feed.example/{api_key}", date(2025, 10, 25), date(2025, 10, 30)
    )
    daily_run.run_due_requests(requests_df, feed, data_dir, at("2025-10-24 21:00"))
    report_df = daily_run.run_due_requests(
        requests_df, feed, data_dir, at("2025-10-27 21:59")
    )
    days = [date(2025, 10, day) for day in (25, 26, 27)]
    assert rows_of(report_df.select("run_day", "requests", "answered")) == [
        (day, 1, 1) for day in days
    ]
    assert rows_of(datasets.quotes(spark, data_dir).select("id")) == [
        (f"daily-{day}",) for day in days
    ]
    assert datasets.responses(spark, data_dir).count() == len(days)


def test_reversed_date_range_has_no_missing_days(spark):
    quotes_df = make_quotes_df(spark, [make_quote("2025-10-26 21:30", "a", 1.0)])
    assert rows_of(
        schedule.missing_days(quotes_df, date(2025, 10, 26), date(2025, 10, 27))
    ) == [(date(2025, 10, 27), at("2025-10-26 22:00"))]
    assert schedule.missing_days(quotes_df, date(2025, 10, 28)).isEmpty()

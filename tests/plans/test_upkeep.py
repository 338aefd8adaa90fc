"""Test that maintenance jobs are idempotent and leave unaffected data unchanged."""

from __future__ import annotations

import math

import pytest

from quotehouse import schemas
from quotehouse.plans.upkeep import corrections, export, in_place, repairs
from quotehouse.sources import datasets
from quotehouse.sources.tables import Table, quote_table
from tests.support import (
    assert_results_equal,
    make_df,
    make_quote,
    make_quotes_df,
    record,
    make_response,
    make_responses_df,
    rows_of,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    history_table = quote_table(spark, str(tmp_path / "quotes"))
    timestamps = [
        "2025-01-01 10:00",
        "2025-01-02 10:00",
        "2025-01-02 10:00",
        "2025-01-02 11:00",
    ]
    history_table.append(
        make_quotes_df(
            spark,
            [
                make_quote(ts, "a", 1.0, index=n + 1, supply=5.0)
                for n, ts in enumerate(timestamps)
            ],
        )
    )
    return history_table


@pytest.mark.parametrize(
    "repair", [repairs.scrub_nan, repairs.renumber, repairs.drop_replays, repairs.thin]
)
def test_repair_is_idempotent(spark, odd_folder, repair):
    repaired_df = repair(datasets.quotes(spark, odd_folder)).select(
        *schemas.STORED_QUOTE.names
    )
    compare_cols = (
        ["index", "timestamp", "id", "rank"]
        if repair is repairs.renumber
        else repaired_df.columns
    )
    assert_results_equal(
        repair(repaired_df).select(*compare_cols), repaired_df.select(*compare_cols)
    )


def test_in_place_repairs_rewrite_only_affected_partitions(spark, table):
    table.append(
        make_quotes_df(spark, [make_quote("2025-01-03 10:00", "a", math.nan, index=9)])
    )
    assert [in_place.scrub(table) for _ in range(2)] == [["2025-01-03"], []]
    assert [in_place.dedupe(table) for _ in range(2)] == [["2025-01-02"], []]
    assert [in_place.thin(table, full_days) for full_days in (2, 1, 1)] == [
        [],
        ["2025-01-02"],
        [],
    ]
    assert rows_of(table.read().select("index", "priceusd")) == [
        (1, 1.0),
        (4, 1.0),
        (9, None),
    ]
    assert len(in_place.renumber(table)) == 3
    assert rows_of(table.read().select("index")) == [(1,), (2,), (3,)]


def test_reload_replaces_one_snapshot_and_rewrites_one_partition(spark, table):
    unaffected_files = table.read(["2025-01-01"]).inputFiles()
    responses = [
        make_response("r", "2025-01-02 10:00", [record("b")]),
        make_response("bad", "2025-01-02 11:00", [record(None)]),
    ]
    for _ in range(2):
        corrections.reload_responses(make_responses_df(spark, responses), table)
        assert rows_of(table.read().select("index", "id")) == [
            (0, "b"),
            (1, "a"),
            (4, "a"),
        ]
    assert table.read(["2025-01-01"]).inputFiles() == unaffected_files


def test_upsert_preserves_index_and_overwrites_with_null(spark, table, tmp_path):
    def make_staged_record(
        record_id: int, asset_id: str, price: str, rank: str = "1"
    ) -> dict:
        asset_fields = {"id": asset_id, "rank": rank, "symbol": "S", "name": "N"}
        return {
            "record_id": record_id,
            "batch_id": 1,
            "timestamp": "2025-01-02 10:00:00",
            "priceusd": price,
            **asset_fields,
        }

    staged_records = [
        make_staged_record(1, "a", "2"),
        make_staged_record(2, "a", "3"),
        make_staged_record(3, "a", "4", rank="x"),
        make_staged_record(4, "new", "5"),
    ]
    for _ in range(2):
        corrections.upsert_records(
            make_df(spark, staged_records, schemas.STAGED_RECORD),
            table,
            str(tmp_path / "rejects"),
        )
        assert rows_of(table.read().select("index", "id", "priceusd", "supply")) == [
            (1, "a", 1.0, 5.0),
            (2, "a", 3.0, None),
            (4, "a", 1.0, 5.0),
            (5, "new", 5.0, None),
        ]


def test_export_round_trips_all_columns(spark, odd_folder, tmp_path):
    quotes_df = datasets.quotes(spark, odd_folder)
    export_dir = str(tmp_path / "export")
    export.export_history(quotes_df, export_dir)
    assert rows_of(
        export.read_export(spark, export_dir).select(*quotes_df.columns)
    ) == rows_of(quotes_df)

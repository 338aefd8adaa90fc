"""Tests that streaming results match batch results with late data, duplicates and restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from quotehouse import jobs
from quotehouse.plans.loading.records import get_quarantine_table
from quotehouse.sources import datasets, sinks
from quotehouse.sources.tables import Table, quote_table
from quotehouse.streaming import assets, prices, runner, sql
from tests import odd_tables
from tests.support import (
    assert_results_equal,
    at,
    make_df,
    make_quote,
    make_quotes_df,
    record,
    make_response,
    rows_of,
    run_sql,
    write_part,
)

# Maps each streaming table to its reference SQL and the source tables delivered incrementally.
STREAM_CASES = {
    "prices": (sql.STREAM_LATEST_PRICES, ["api_responses"]),
    "listings": (sql.STREAM_NEW_LISTINGS, ["api_responses"]),
    "bars": (sql.STREAM_HOURLY_BARS, ["asset_quotes"]),
    "jumps": (sql.STREAM_PRICE_JUMP_ALERTS, ["asset_quotes"]),
    "health": (sql.STREAM_FEED_HEALTH, ["api_responses"]),
    "incidents": (sql.STREAM_FAILURE_INCIDENTS, ["api_responses"]),
    "overdue": (sql.STREAM_OVERDUE_REQUESTS, ["api_responses", "fetch_requests"]),
}
NUM_PARTS = 3


def follow(spark, subject: str, folder) -> None:
    """Stream shuffled edge-case data in parts, then replay one, checking each run against the batch SQL."""
    query, streamed_tables = STREAM_CASES[subject]
    tables = odd_tables.build()
    data_dir = str(folder / "data")
    for name, rows in tables.items():
        random.Random(name).shuffle(rows)
        write_part(data_dir, name, [] if name in streamed_tables else rows)
    for part in [*range(NUM_PARTS), 0]:
        for name in (
            streamed_tables
            if part or not (folder / "live").exists()
            else streamed_tables[:1]
        ):
            write_part(data_dir, name, tables[name][part::NUM_PARTS])
        expected = run_sql(query, data_dir)
        assert_results_equal(
            jobs.watch(spark, data_dir, str(folder / "live"), subject).select(
                *expected.column_names
            ),
            expected,
        )


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAM_CASES)) as pool:
        yield {
            subject: pool.submit(
                follow, spark, subject, tmp_path_factory.mktemp(subject)
            )
            for subject in STREAM_CASES
        }


@pytest.mark.parametrize("subject", STREAM_CASES)
def test_stream_matches_batch_result_after_every_run(followed, subject):
    followed[subject].result()


def test_late_quote_retracts_and_adds_alerts_across_days(spark, tmp_path):
    tracker = prices.PriceJumpTracker(spark, str(tmp_path / "jumps"), buckets=2)

    def process_and_get_alerts(*day_price_pairs) -> list[tuple]:
        quotes = [
            make_quote(at("2025-01-01") + timedelta(days), "a", price)
            for days, price in day_price_pairs
        ]
        write_part(tmp_path, "asset_quotes", quotes)
        tracker.run(
            datasets.stream(spark, str(tmp_path), "asset_quotes"),
            str(tmp_path / "progress"),
        )
        return rows_of(tracker.alerts().select("previous_price", "priceusd"))

    assert process_and_get_alerts((0, 100.0), (40, 130.0)) == [(100.0, 130.0)]
    assert process_and_get_alerts((20, 115.0)) == []
    assert process_and_get_alerts((20, 200.0)) == [(100.0, 200.0), (200.0, 130.0)]


def test_micro_batch_reads_only_affected_assets_and_writes_only_new_alerts(
    spark, tmp_path, monkeypatch
):
    tracker = prices.PriceJumpTracker(spark, str(tmp_path / "jumps"), buckets=2)

    def process_quotes(quotes: list[dict]) -> None:
        write_part(tmp_path, "asset_quotes", quotes)
        tracker.run(
            datasets.stream(spark, str(tmp_path), "asset_quotes"),
            str(tmp_path / "progress"),
        )

    process_quotes(
        [
            make_quote(f"2025-01-01 0{hour}:00", str(asset), 2.0**hour)
            for asset in range(1500)
            for hour in range(2)
        ]
    )
    read_counts = []
    original_long_series = prices.timeline.long_series
    monkeypatch.setattr(
        prices.timeline,
        "long_series",
        lambda df: read_counts.append(df.count()) or original_long_series(df),
    )
    process_quotes([make_quote("2025-01-01 05:00", "7", 9.0)])
    assert read_counts == [3] and tracker.alerts().count() == 1501
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(str(tmp_path / "jumps/alerts"))
        .count()
        == 1501
    )


def test_streams_reflect_only_committed_and_current_quotes(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    table = quote_table(spark, datasets.get_dataset_path(data_dir, "asset_quotes"))

    def run_streams() -> list[list[tuple]]:
        with ThreadPoolExecutor(2) as pool:
            bars_df, jumps_df = pool.map(
                lambda name: jobs.watch(spark, data_dir, str(tmp_path / name), name),
                ["bars", "jumps"],
            )
        return [
            rows_of(bars_df.select("id", "high", "close")),
            rows_of(jumps_df.select("previous_price", "priceusd")),
        ]

    prices_by_time = {
        "2025-01-01 10:00": 1.0,
        "2025-01-01 10:30": 100.0,
        "2025-01-05": 1.02,
        "2025-01-09": 1.2,
    }
    table.append(
        make_quotes_df(
            spark,
            [make_quote(time, "a", price) for time, price in prices_by_time.items()],
        )
    )
    uncommitted_path = f"{table.path}/load=00000002-append/snapshot_date=2025-01-01"
    make_quotes_df(spark, [make_quote("2025-01-01", "uncommitted", 5.0)]).write.parquet(
        uncommitted_path
    )
    assert run_streams() == [
        [("a", 1.02, 1.02), ("a", 1.2, 1.2), ("a", 100.0, 100.0)],
        [(1.0, 100.0), (100.0, 1.02)],
    ]

    # Upsert a correction, clear a date partition, and compact an append before the streams consume it.
    sinks.upsert_by_keys(
        make_quotes_df(spark, [make_quote("2025-01-01 10:30", "a", 0.99)]),
        table,
        ["timestamp", "id"],
    )
    table.replace(make_quotes_df(spark, []), ["2025-01-05"])
    table.append(make_quotes_df(spark, [make_quote("2025-01-01", "b", 2.0)]))
    table.compact()
    assert run_streams() == [
        [("a", 1.0, 0.99), ("a", 1.2, 1.2), ("b", 2.0, 2.0)],
        [(0.99, 1.2)],
    ]

    table.replace(table.read().where("id = 'b'"))
    assert run_streams() == [[("b", 2.0, 2.0)], []]


def test_consume_changes_polls_at_interval_until_job_stops(spark, tmp_path):
    table = quote_table(spark, str(tmp_path / "quotes"))
    batches = []

    def process_batch(batch_df, replaced_days, _) -> None:
        batches.append((rows_of(batch_df.select("id")), replaced_days))
        if len(batches) == 2:
            raise OSError("enough")
        table.append(make_quotes_df(spark, [make_quote("2025-01-01", "later", 1.0)]))

    table.append(make_quotes_df(spark, [make_quote("2025-01-01", "first", 1.0)]))
    with pytest.raises(Exception, match="enough"):
        runner.consume_changes(
            table, str(tmp_path / "progress"), process_batch, every="1 second"
        )
    assert batches == [([("first",)], []), ([("later",)], [])]


def test_merge_writes_only_incoming_rows(spark, tmp_path):
    def make_prices_df(num_assets: int, hour: int):
        return make_df(
            spark,
            [
                (str(n), at(f"2025-01-01 {hour:02}:00"), hour + 1.0)
                for n in range(num_assets)
            ],
            assets.CURRENT_PRICE_SCHEMA,
        )

    table = assets.current_price_table(spark, str(tmp_path / "prices"))
    table.merge(make_prices_df(5000, 0))
    for hour in range(20, 0, -1):
        table.merge(make_prices_df(3, hour))
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(table.path).count()
        == 5000 + 20 * 3
    )

    table.compact()
    assert table.scan().count() == 5000
    assert rows_of(table.read().groupBy("priceusd").count()) == [(21.0, 3), (1.0, 4997)]


def test_ingestion_is_exactly_once_after_crash_late_response_and_checkpoint_loss(
    spark, tmp_path, monkeypatch
):
    target_path = str(tmp_path / "quotes")
    quarantine_path = str(tmp_path / "quarantine")

    def ingest(checkpoint: str = "progress") -> int:
        landing_path = datasets.get_dataset_path(tmp_path, "api_responses")
        return jobs.ingest(
            spark,
            landing_path,
            target_path,
            quarantine_path,
            str(tmp_path / checkpoint),
        ).loaded

    def append_then_crash(table, *args, **kwargs):
        load = original_append(table, *args, **kwargs)
        if table.path == target_path:
            raise OSError("stopped before the progress was saved")
        return load

    records = [record("a"), record("a", priceUsd="9"), record(None), record("b")]
    first = make_response("first", "2025-01-01", records)
    second = make_response("second", "2025-01-02", records)
    write_part(tmp_path, "api_responses", [second])
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Table, "append", append_then_crash)
        ingest()
    assert ingest() == 0

    write_part(tmp_path, "api_responses", [first, second])
    assert (ingest(), ingest(), ingest("lost")) == (2, 0, 0)
    stored_df = quote_table(spark, target_path).read().select("index", "id", "priceusd")
    assert rows_of(stored_df) == [
        (1, "a", 1.5),
        (2, "b", 1.5),
        (3, "a", 1.5),
        (4, "b", 1.5),
    ]
    quarantined_df = (
        get_quarantine_table(spark, quarantine_path).read().select("request_id", "pos")
    )
    assert rows_of(quarantined_df) == [("first", 2), ("second", 2)]

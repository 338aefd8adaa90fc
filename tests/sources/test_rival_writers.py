"""Tests for concurrent writers that share no state other than the table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotehouse import schemas
from quotehouse.sources import sinks
from quotehouse.sources.tables import ConcurrentWriteError, Table, quote_table
from tests.support import make_quote, make_quotes_df, rows_of

DAY_ONE = "2025-01-01 10:00"
DAY_TWO = "2025-01-02 10:00"


class PendingWriter:
    """A writer that snapshots the table state on creation and commits only when ``insert`` is called."""

    def __init__(self, table: Table):
        self.table = quote_table(table.spark, table.path)
        self.basis = self.table.basis(schemas.QUOTE_KEY, serial=True)

    def insert(self, asset_ids: str, timestamp: str = DAY_ONE) -> int:
        rows = [
            make_quote(timestamp, asset_id, 1.0, index=index)
            for index, asset_id in enumerate(asset_ids, self.basis.greatest + 1)
        ]
        return self.table.append(
            make_quotes_df(self.table.spark, rows), basis=self.basis
        ).count()


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = quote_table(spark, str(tmp_path / "quotes"))
    seeded_table.append(
        make_quotes_df(spark, [make_quote(DAY_ONE, "stored", 1.0, index=10)])
    )
    return seeded_table


def collect_indexed_ids(table: Table) -> list[tuple]:
    return rows_of(table.read().select("index", "id"))


def test_stale_writers_skip_concurrently_committed_keys_and_indexes(table):
    first, second, third, fourth = (PendingWriter(table) for _ in range(4))
    assert [
        first.insert("ab"),
        second.insert("bc"),
        third.insert("ca"),
        fourth.insert("a", DAY_TWO),
    ] == [2, 1, 0, 1]
    assert collect_indexed_ids(table) == [
        (10, "stored"),
        (11, "a"),
        (12, "b"),
        (14, "c"),
        (17, "a"),
    ]
    assert PendingWriter(table).insert("d") == 1 and collect_indexed_ids(table)[-1] == (
        18,
        "d",
    )
    assert table.obsolete_folders() == []


def test_slow_writer_reassigns_indexes_only_once_despite_repeated_conflicts(
    table, monkeypatch
):
    slow_writer = PendingWriter(table)
    concurrent_ids = iter("xyz")
    original_stage = slow_writer.table._stage

    def stage_after_concurrent_commit(*args, **kwargs):
        PendingWriter(table).insert(next(concurrent_ids))
        return original_stage(*args, **kwargs)

    monkeypatch.setattr(slow_writer.table, "_stage", stage_after_concurrent_commit)
    slow_writer.insert("ab")
    assert collect_indexed_ids(table) == [
        (10, "stored"),
        (11, "x"),
        (12, "a"),
        (13, "b"),
        (14, "y"),
    ]


def test_failed_commit_leaves_no_rows_and_does_not_block_other_writers(
    table, monkeypatch
):
    failing_writer = PendingWriter(table)
    other_writer = PendingWriter(table)
    monkeypatch.setattr(failing_writer.table, "_commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_writer.insert("ab")
    assert other_writer.insert("a") == 1 and collect_indexed_ids(table) == [
        (10, "stored"),
        (11, "a"),
    ]


def test_append_survives_concurrent_compaction_and_skips_compacted_keys(table):
    stale_writer = PendingWriter(table)
    PendingWriter(table).insert("a")
    assert Table.open(table.spark, table.path).compact() == ["2025-01-01"]
    stale_writer.insert("ab")
    assert collect_indexed_ids(table) == [(10, "stored"), (11, "a"), (13, "b")]


def test_unresolvable_write_conflicts_raise_and_leave_no_data(spark, table):
    exclusive_basis = table.basis(exclusive=True)
    serial_basis = table.basis(serial=True)
    PendingWriter(table).insert("a")
    table.append(
        make_quotes_df(spark, [make_quote(DAY_TWO, "elsewhere", 1.0)]),
        basis=exclusive_basis,
    )
    with pytest.raises(ConcurrentWriteError):
        table.append(
            make_quotes_df(spark, [make_quote(DAY_ONE, "same day", 1.0)]),
            basis=exclusive_basis,
        )
    with pytest.raises(ConcurrentWriteError):
        sinks.upsert_by_keys(
            make_quotes_df(spark, [make_quote("2025-02-01", "b", 1.0, index=11)]),
            table,
            ["timestamp"],
            serial_basis,
        )
    assert (
        collect_indexed_ids(table) == [(1, "elsewhere"), (10, "stored"), (11, "a")]
        and table.obsolete_folders() == []
    )


def test_concurrent_writers_all_succeed_when_table_does_not_exist(spark, tmp_path):
    def insert(asset_ids: str) -> int:
        return PendingWriter(quote_table(spark, str(tmp_path / "new"))).insert(
            asset_ids
        )

    with ThreadPoolExecutor(4) as pool:
        assert sum(pool.map(insert, ["abc", "cde", "efa", "g"])) == 7
    indexes, asset_ids = zip(
        *collect_indexed_ids(Table.open(spark, str(tmp_path / "new")))
    )
    assert len(set(indexes)) == 7 and sorted(asset_ids) == list("abcdefg")

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotehouse import schemas
from quotehouse.operators.joins import build_key_filter, bloom_semi_join
from quotehouse.operators.selection import filter_new_rows
from quotehouse.sources import sinks
from quotehouse.sources.tables import (
    ConcurrentWriteError,
    Table,
    partition_by_day,
    quote_table,
)
from tests.support import make_df, sum_plan_metric, make_quote, make_quotes_df, rows_of

DAY_ONE = "2025-01-01 10:00"
DAY_TWO = "2025-01-02 10:00"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = quote_table(spark, str(tmp_path / "quotes"))
    seeded_table.append(
        make_quotes_df(
            spark,
            [make_quote(DAY_ONE, "a", 1.0, index=7), make_quote(DAY_TWO, "b", 2.0)],
        )
    )
    return seeded_table


def prices(table: Table, **read_kwargs) -> list[tuple]:
    return rows_of(table.read(**read_kwargs).select("id", "priceusd"))


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, table):
    df = make_quotes_df(spark, [make_quote(DAY_ONE, "a", 1.0)])
    assert sinks.append_table(df.select(*reversed(df.columns)), table) == 1
    assert prices(table) == [("a", 1.0), ("a", 1.0), ("b", 2.0)]
    assert prices(table, partitions=["2025-01-02"]) == [("b", 2.0)]


def test_failed_write_leaves_table_unchanged_and_does_not_block_later_writes(
    spark, table
):
    with pytest.raises(Exception, match="Bad row: symbol"):
        table.replace(
            make_quotes_df(
                spark,
                [
                    make_quote(DAY_ONE, "c", 3.0),
                    make_quote(DAY_TWO, "d", 4.0, symbol=None),
                ],
            )
        )
    assert prices(table) == [("a", 1.0), ("b", 2.0)]
    table.append(make_quotes_df(spark, [make_quote(DAY_ONE, "c", 3.0)]))
    assert prices(table) == [("a", 1.0), ("b", 2.0), ("c", 3.0)]


def test_read_ignores_uncommitted_files(spark, table):
    uncommitted_dir = f"{table.path}/load=00000002-rewrite/snapshot_date=2025-01-01"
    make_quotes_df(spark, [make_quote(DAY_ONE, "lost", 0.0)]).write.parquet(
        uncommitted_dir
    )
    assert prices(table) == [("a", 1.0), ("b", 2.0)]
    assert table.obsolete_folders() == [uncommitted_dir]


def test_replace_overwrites_only_given_partitions_even_with_empty_input(spark, table):
    table.replace(
        table.read(["2025-01-01"]).withColumn("priceusd", F.lit(9.0)), ["2025-01-01"]
    )
    assert prices(table) == [("a", 9.0), ("b", 2.0)]
    table.replace(make_quotes_df(spark, []), ["2025-01-02"])
    assert prices(table) == [("a", 9.0)]
    table.append(make_quotes_df(spark, [make_quote(DAY_TWO, "c", 3.0)]))
    assert prices(table) == [("a", 9.0), ("c", 3.0)]


def test_compaction_merges_only_fragmented_partitions(spark, table):
    table.append(make_quotes_df(spark, [make_quote(DAY_ONE, "c", 3.0)]))
    assert Table.open(spark, table.path).compact() == ["2025-01-01"]
    assert prices(table) == [("a", 1.0), ("b", 2.0), ("c", 3.0)]
    assert len(table.read().inputFiles()) == 2
    assert [Path(directory).name for directory in table.obsolete_folders()] == [
        "snapshot_date=2025-01-01"
    ] * 2
    assert table.compact() == []


def test_stale_replace_is_rejected_only_for_concurrently_modified_partitions(
    spark, table
):
    day_one_df = table.read(["2025-01-01"])
    day_two_df = table.read(["2025-01-02"])
    quote_table(spark, table.path).append(
        make_quotes_df(spark, [make_quote(DAY_ONE, "meanwhile", 3.0)])
    )
    assert len(prices(table)) == 3
    with pytest.raises(ConcurrentWriteError):
        table.replace(day_one_df, ["2025-01-01"])
    table.replace(day_two_df, ["2025-01-02"])
    with pytest.raises(ConcurrentWriteError):
        table.replace(day_one_df)
    basis = table.basis()
    table.replace(table.read(["2025-01-01"]), ["2025-01-01"], basis=basis)
    assert prices(table) == [("a", 1.0), ("b", 2.0), ("meanwhile", 3.0)]


def test_cleanup_removes_only_compacted_loads_written_by_same_instance(spark, table):
    second_writer, [earlier_load] = quote_table(spark, table.path), table.loads()
    second_writer.append(make_quotes_df(spark, [make_quote(DAY_ONE, "c", 3.0)]))
    second_writer.compact()
    second_writer.remove_own_obsolete_folders()
    assert second_writer.obsolete_folders() == [
        f"{table.path}/{earlier_load}/snapshot_date=2025-01-01"
    ]
    assert prices(second_writer) == [("a", 1.0), ("b", 2.0), ("c", 3.0)]


def test_write_skips_shuffle_only_for_parallel_scan_clustered_by_day(spark, table):
    def make_scan_df(num_tasks: int, day_expr):
        return spark.range(0, 50_000, 1, num_tasks).select(
            F.date_from_unix_date(day_expr.cast("int")).alias("timestamp")
        )

    sorted_days = F.col("id") / 500
    interleaved_days = F.col("id") % 100
    num_tasks = max(8, spark.sparkContext.defaultParallelism)
    assert table.is_clustered(make_scan_df(num_tasks, sorted_days))
    assert not table.is_clustered(make_scan_df(num_tasks, interleaved_days))
    assert table.is_clustered(make_scan_df(1, sorted_days)) == (
        spark.sparkContext.defaultParallelism == 1
    )


def test_rejects_schema_mismatch_non_table_directory_and_legacy_layout(
    spark, table, tmp_path
):
    with pytest.raises(ValueError, match="another schema"):
        Table(spark, table.path, schemas.QUOTE).create()
    with pytest.raises(ValueError, match="aren't a table"):
        quote_table(spark, str(tmp_path)).create()
    legacy_table = quote_table(spark, str(tmp_path / "older"))
    legacy_table.files.create("load=00000001-append/_COMMITTED")
    with pytest.raises(ValueError, match="commit markers"):
        legacy_table.read()


def test_max_index_is_tracked_in_metadata_and_reset_by_full_replace(spark, table):
    def get_max_index() -> int:
        return quote_table(spark, table.path).basis(serial=True).greatest

    table.append(make_quotes_df(spark, []))
    assert get_max_index() == 7
    table.append(make_quotes_df(spark, [make_quote(DAY_TWO, "c", 1.0, index=80)]))
    table.replace(
        make_quotes_df(spark, [make_quote(DAY_TWO, "c", 1.0, index=2)]), ["2025-01-02"]
    )
    assert get_max_index() == 80
    table.replace(make_quotes_df(spark, [make_quote(DAY_TWO, "c", 1.0, index=3)]))
    assert get_max_index() == 3


def test_conflict_check_reads_only_time_range_of_new_rows(spark, table):
    def get_overlapping_ids(*timestamps: str) -> list[tuple]:
        new_df = make_quotes_df(
            spark, [make_quote(timestamp, "new", 1.0) for timestamp in timestamps]
        )
        return rows_of(
            sinks.read_overlapping_rows(new_df, table, schemas.QUOTE_KEY).select("id")
        )

    assert get_overlapping_ids(DAY_ONE, "2025-01-02 09:59:59.999999") == [("a",)]
    assert get_overlapping_ids("2024-12-31", "2025-01-02 11:00") == [("b",)]
    assert get_overlapping_ids() == []


def test_insert_ignore_skips_conflicts_only_when_keys_are_given(spark, tmp_path):
    batch_df = make_df(
        spark,
        [(1, 1, math.nan), (2, 1, 2.0), (3, None, 3.0)],
        "seq int, k int, v double",
    )
    target = str(tmp_path / "inserted")
    assert sinks.insert_ignore(batch_df, target, ["k"], "seq") == 2
    assert rows_of(sinks.resolve_target_table(batch_df, target).read()) == [
        (1, 1, None),
        (3, None, 3.0),
    ]
    assert sinks.insert_ignore(batch_df, target, ["k"], "seq") == 1
    assert sinks.insert_ignore(batch_df, target) == 3


def generate_quotes(spark, num_rows: int, num_assets: int, id_suffix: str = "asset"):
    """Generate synthetic quotes for one day in load order: consecutive snapshots, each containing every asset."""
    row_id = F.col("id")
    return spark.range(num_rows).select(
        row_id.alias("index"),
        F.expr(
            f"TIMESTAMP_NTZ '2025-01-01' + INTERVAL 1 SECOND * (id DIV {num_assets})"
        ).alias("timestamp"),
        F.concat(F.md5((row_id % num_assets).cast("string")), F.lit(id_suffix)).alias(
            "id"
        ),
        F.lit(1).alias("rank"),
        *(F.lit("text").alias(name) for name in ("symbol", "name")),
    )


def test_single_asset_filter_skips_other_files_and_pages(spark, tmp_path):
    unsorted_table = Table(
        spark, str(tmp_path / "plain"), schemas.STORED_QUOTE, partition_by_day()
    )
    sorted_table = quote_table(spark, str(tmp_path / "sorted"))
    for table in (unsorted_table, sorted_table):
        table.append(generate_quotes(spark, 120_000, 40_000))
    [asset_id] = generate_quotes(spark, 1, 1).select("id").first()
    actual_df, expected_df = (
        table.read().where(F.col("id") == asset_id)
        for table in (sorted_table, unsorted_table)
    )
    assert rows_of(actual_df) == rows_of(expected_df) and actual_df.count() == 3
    rows_scanned = sum_plan_metric(actual_df, "Scan", "numOutputRows")
    assert (
        rows_scanned <= 4000
        and sum_plan_metric(expected_df, "Scan", "numOutputRows") == 120_000
    )

    # This file's min/max id range includes the asset, so only its Bloom filter can exclude it.
    sorted_table.append(generate_quotes(spark, 60_000, 60_000, "other"))
    filtered_df = build_key_filter(actual_df, "id")(sorted_table.read())
    assert sum_plan_metric(filtered_df, "Scan", "numOutputRows") == rows_scanned


def test_insert_shuffle_size_is_proportional_to_batch_size(spark):
    existing_df = generate_quotes(spark, 300_000, 1000)
    batch_df = (
        generate_quotes(spark, 303_000, 1000)
        .where("index % 1001 = 0")
        .withColumn("rank", F.lit(2))
    )
    new_df = filter_new_rows(batch_df, existing_df, schemas.QUOTE_KEY)
    assert rows_of(new_df.select("index")) == [(300_300,), (301_301,), (302_302,)]
    assert (
        0
        < sum_plan_metric(new_df, "Exchange", "shuffleRecordsWritten")
        <= 4 * batch_df.count()
    )


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(spark):
    probe_df = spark.range(5000)
    keys_df = spark.range(0, 5000, 50).select(F.col("id").cast("int"))
    matched_keys = {
        key for (key,) in rows_of(bloom_semi_join(probe_df, keys_df, ["id"], words=8))
    }
    assert set(range(0, 5000, 50)) < matched_keys < set(range(5000))

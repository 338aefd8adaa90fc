"""Test that partition rewrites shuffle the changed rows and copy the remaining rows without a shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.operators import joins
from quotehouse.plans.upkeep import in_place, queries
from quotehouse.sources import datasets, sinks
from quotehouse.sources.tables import (
    ConcurrentWriteError,
    Table,
    partition_by_day,
    quote_table,
)
from tests.support import make_df, sum_plan_metric, make_quote, make_quotes_df, rows_of

ROWS, CHANGED = 20_000, 100
TIME = "2025-01-01 10:00"


@pytest.fixture
def history(spark) -> DataFrame:
    """Return four days of synthetic quotes in load order, one per timestamp and asset."""
    return spark.range(0, ROWS, 1, spark.sparkContext.defaultParallelism).select(
        F.col("id").alias("index"),
        F.expr("TIMESTAMP_NTZ '2025-01-01' + INTERVAL 29 MINUTES * (id DIV 100)").alias(
            "timestamp"
        ),
        (F.col("id") % 100).cast("string").alias("id"),
        F.lit(1).alias("rank"),
        *(F.lit("text").alias(name) for name in ("symbol", "name")),
    )


@pytest.fixture
def resent(history) -> DataFrame:
    """Return updated versions of a few quotes from each day."""
    sampled_df = history.where(F.col("index") % (ROWS // CHANGED) == 0)
    return sampled_df.withColumns({"index": F.col("index") + ROWS, "rank": F.lit(2)})


@pytest.fixture
def table(spark, history, tmp_path) -> Table:
    history_table = quote_table(spark, str(tmp_path / "quotes"))
    history_table.append(history)
    return history_table


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the number of shuffled rows for each write that replaces stored rows."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_with_shuffle_count(writer: DataFrameWriter, path: str) -> None:
        if "-replace-" in path:
            shuffle_counts.append(
                sum_plan_metric(writer._df, "Exchange", "shuffleRecordsWritten")
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_shuffle_count)
    return shuffle_counts


def test_upsert_shuffle_is_proportional_to_changed_rows(
    table, history, resent, shuffled
):
    sinks.upsert_by_keys(resent, table, schemas.QUOTE_KEY)
    expected_df = history.join(
        resent, list(schemas.QUOTE_KEY), "left_anti"
    ).unionByName(resent)
    assert rows_of(table.read().select(*expected_df.columns)) == rows_of(expected_df)
    assert 0 < sum(shuffled) <= 10 * CHANGED


def test_dedupe_shuffles_full_rows_only_for_duplicates(
    table, history, resent, shuffled
):
    table.append(resent)
    assert in_place.dedupe(table) == table.partitions_of(resent)
    assert rows_of(table.read().select(*history.columns)) == rows_of(history)
    assert 0 < sum(shuffled) <= 10 * CHANGED


def test_deduped_copy_shuffles_full_rows_only_for_duplicates(
    spark, history, resent, shuffled, tmp_path
):
    for df in (history, resent.coalesce(1)):
        df.write.mode("append").save(
            datasets.get_dataset_path(tmp_path, "asset_quotes")
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    deduped_df = queries.dedupe_replayed_loads(session, str(tmp_path))
    expected_copies = F.when(F.col("index") % (ROWS // CHANGED) == 0, 2).otherwise(1)
    assert rows_of(deduped_df.select(*history.columns, "copies")) == rows_of(
        history.withColumn("copies", expected_copies)
    )
    assert 0 < sum(shuffled) <= 10 * CHANGED


def test_split_by_undersized_bloom_filter_preserves_rows_and_keeps_equal_keys_together(
    spark,
):
    df = make_df(
        spark,
        [(key, variant) for key in [None, *range(2000)] for variant in "ab"],
        "key long, _word string",
    )
    keys_df = df.where("key IS NULL OR key % 50 = 0")
    candidate_rows, unmatched_rows = map(
        rows_of, joins.split_by_bloom_filter(df, keys_df, ["key"], words=4)
    )
    assert sorted(candidate_rows + unmatched_rows, key=str) == sorted(
        rows_of(df), key=str
    )
    assert set(rows_of(keys_df)) < set(candidate_rows) and unmatched_rows
    assert not {key for key, _ in candidate_rows} & {key for key, _ in unmatched_rows}


def test_rewrite_compacts_small_files_in_partition(spark, history, tmp_path):
    table = quote_table(spark, str(tmp_path / "quotes"))
    num_files = 8 * (spark.sparkContext.defaultParallelism + 1)
    table.append(
        history.where(F.col("index") < 4000).repartition(num_files), clustered=True
    )
    sinks.upsert_by_keys(
        make_quotes_df(spark, [make_quote(TIME, "new", 1.0)]), table, schemas.QUOTE_KEY
    )
    assert len(table.read().inputFiles()) == 1 and table.read().count() == 4001


def test_dedupe_preserves_extra_columns_for_unique_and_duplicate_rows(spark, tmp_path):
    schema = StructType(
        schemas.STORED_QUOTE.fields + schemas.optional(source=schemas.TEXT)
    )
    table = Table(spark, str(tmp_path / "quotes"), schema, partition_by_day())
    rows = [
        make_quote(TIME, asset_id, 1.0, index=index, source=f"load {index}")
        for index, asset_id in enumerate("aab")
    ]
    table.append(make_df(spark, rows, schema))
    in_place.dedupe(table)
    assert rows_of(table.read().select("id", "source")) == [
        ("a", "load 0"),
        ("b", "load 2"),
    ]


def test_dedupe_fails_on_concurrent_append_after_duplicate_scan(
    spark, tmp_path, monkeypatch
):
    table, concurrent_writer = (
        quote_table(spark, str(tmp_path / "quotes")) for _ in range(2)
    )
    table.append(
        make_quotes_df(spark, [make_quote(TIME, asset_id, 1.0) for asset_id in "aab"])
    )

    def append_then_get_partitions(df: DataFrame) -> list[str]:
        concurrent_writer.append(make_quotes_df(spark, [make_quote(TIME, "b", 1.0)]))
        return concurrent_writer.partitions_of(df)

    monkeypatch.setattr(table, "partitions_of", append_then_get_partitions)
    with pytest.raises(ConcurrentWriteError):
        in_place.dedupe(table)
    assert in_place.dedupe(concurrent_writer) == ["2025-01-01"] and rows_of(
        concurrent_writer.read().select("id")
    ) == [("a",), ("b",)]

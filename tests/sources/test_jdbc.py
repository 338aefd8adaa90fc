"""Tests for JDBC reads and writes, using the embedded Derby database that ships with Spark."""

from __future__ import annotations

import json
import math
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.sources import jdbc, sinks
from tests.sources import failing_task
from tests.support import assert_results_equal, at, make_df, get_executed_plan, rows_of

ROOT = Path(__file__).parents[2]
NUMBER_SCHEMA = StructType(schemas.required(n=schemas.LONG))
ROW_SCHEMA = StructType(
    schemas.required(n=schemas.LONG, time=schemas.TIMESTAMP, id=schemas.TEXT)
    + schemas.optional(price=schemas.DOUBLE, link=schemas.TEXT)
)


def rows(spark, numbers):
    timestamp = at("2025-11-02 01:30:00.000001")
    return make_df(
        spark,
        [(n, timestamp, f" ü'\n{n} ", None, "x" * 40_000) for n in numbers],
        ROW_SCHEMA,
    )


@pytest.fixture
def place(spark):
    with jdbc.trial_table(spark, "rows") as (database, table):
        yield database, table


@pytest.mark.parametrize("atomic", [False, True])
def test_round_trip(spark, place, atomic):
    source_df = rows(spark, [1, 1]).union(
        make_df(spark, [(2, at("2025-07-28"), "", 1e-300, None)], ROW_SCHEMA)
    )
    for _ in range(2):
        jdbc.create_table(spark, *place, ROW_SCHEMA)
        assert (
            jdbc.append_jdbc(
                source_df.select(*reversed(source_df.columns)), *place, atomic=atomic
            )
            == 3
        )
    assert_results_equal(jdbc.read_jdbc(spark, *place), source_df.union(source_df))


def test_atomic_append_rolls_back_on_failure_and_is_idempotent_with_keys(spark, place):
    database, table = place
    jdbc.create_table(spark, database, table, ROW_SCHEMA, unique=["n"])
    with pytest.raises(Exception, match="duplicate key"):
        jdbc.append_jdbc(rows(spark, [1, 2, 2]), database, table, atomic=True)
    assert jdbc.read_jdbc(spark, database, table).count() == 0
    assert [
        jdbc.append_jdbc(rows(spark, [1, 2]), database, table, atomic=True, keys=["n"])
        for _ in range(2)
    ] == [2, 0]
    assert jdbc.list_tables(spark, database) == [table]


def test_insert_ignore_skips_existing_keys_and_in_batch_duplicates(spark, place):
    schema = StructType(
        schemas.optional(seq=schemas.INT, k=schemas.INT, v=schemas.DOUBLE)
    )
    jdbc.create_table(spark, *place, schema)
    assert (
        sinks.insert_ignore_jdbc(make_df(spark, [(0, 1, math.nan)], schema), *place)
        == 1
    )
    batch_df = make_df(
        spark,
        [(1, 1, 1.0), (3, 2, 3.0), (2, 2, 2.0), (4, None, 4.0), (5, None, 5.0)],
        schema,
    )
    assert sinks.insert_ignore_jdbc(batch_df, *place, ["k"], "seq") == 3
    assert rows_of(jdbc.read_jdbc(spark, *place)) == [
        (0, 1, None),
        (2, 2, 2.0),
        (4, None, 4.0),
        (5, None, 5.0),
    ]


def test_atomic_append_publishes_one_complete_attempt_per_task(
    spark, place, monkeypatch
):
    original_send, staged_counts = jdbc._send, []

    def send_with_retries(df, *target) -> None:
        """Simulate the first task being retried after its commit, plus a duplicate attempt that is killed halfway."""
        for attempt_df in (df, df.where("_task = 0"), df.where("_task = 0 AND n = 0")):
            original_send(attempt_df, *target)
        staged_counts.append(jdbc.read_jdbc(spark, *target).count())

    monkeypatch.setattr(jdbc, "_send", send_with_retries)
    jdbc.create_table(spark, *place, NUMBER_SCHEMA)
    assert jdbc.append_jdbc(spark.range(0, 8, 1, 4).toDF("n"), *place, atomic=True) == 8
    assert rows_of(jdbc.read_jdbc(spark, *place)) == [
        (n,) for n in range(8)
    ] and staged_counts == [8 + 2 + 1]


def test_atomic_append_publishes_nothing_if_a_task_has_no_complete_attempt(
    spark, place, monkeypatch
):
    original_send = jdbc._send
    monkeypatch.setattr(
        jdbc, "_send", lambda df, *target: original_send(df.where("n <> 3"), *target)
    )
    jdbc.create_table(spark, *place, NUMBER_SCHEMA)
    with pytest.raises(RuntimeError, match=r"tasks \[1\]"):
        jdbc.append_jdbc(spark.range(0, 8, 1, 4).toDF("n"), *place, atomic=True)
    assert jdbc.read_jdbc(spark, *place).isEmpty() and jdbc.list_tables(
        spark, place[0]
    ) == [place[1]]


def test_real_task_failure_after_commit_restages_only_that_tasks_rows():
    process = subprocess.run(
        [sys.executable, "-m", failing_task.__name__],
        cwd=ROOT,
        capture_output=True,
        timeout=300,
    )
    assert json.loads(process.stdout.splitlines()[-1]) == {
        "staged": 400 + 100,
        "published": 400,
        "distinct": 400,
    }


def test_partitioned_read_is_balanced_and_complete_with_pushdown(spark, place):
    database, table = place
    numbers = [*range(-40, 40), *range(40), *range(10**6, 10**6 + 40_000, 1000)]
    jdbc.create_table(spark, database, table, ROW_SCHEMA)
    jdbc.append_jdbc(
        rows(spark, numbers).withColumn("link", F.lit("")), database, table
    )

    result_df = jdbc.read_jdbc(
        spark, jdbc.Database(database.url, connections=4), table, partition="n"
    )
    assert rows_of(result_df.select("n")) == sorted((n,) for n in numbers)
    partition_sizes = [
        size for _, size in rows_of(result_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < len(numbers) / 3
    plan = get_executed_plan(result_df.where(F.col("n") <= 5).select("id"))
    assert "*LessThanOrEqual(n,5)" in plan and "ReadSchema: struct<id:string>" in plan


@pytest.fixture(scope="module")
def mixed(spark):
    """Yield a skewed table: half the rows share one id, timestamps cluster, and every tenth time and price is null."""
    schema = StructType(
        schemas.required(n=schemas.LONG, id=schemas.TEXT)
        + schemas.optional(time=schemas.TIMESTAMP, price=schemas.DOUBLE)
    )
    ids = ["", " ", "a", "a ", "it's", "%", "ü", "😀", "\uff5e", "Z\n", "\\"]
    start = at("2025-11-02 01:30")
    source = [
        (
            n,
            "hot" if n % 2 else ids[n % 11] + "x" * (n % 7),
            start + timedelta(microseconds=n**3),
            (n - 99) * 1e-300,
        )
        for n in range(12_000)
    ]
    source = make_df(
        spark,
        [row if row[0] % 10 else (*row[:2], None, None) for row in source],
        schema,
    )
    with jdbc.trial_table(spark, "mixed") as (database, table):
        jdbc.create_table(spark, database, table, schema)
        jdbc.append_jdbc(source, database, table)
        yield jdbc.Database(database.url, connections=4), table, source


@pytest.mark.parametrize(
    ("partition", "largest"),
    [("time", 0.33), ("price", 0.33), ("id", 0.75), ("id, time", 0.33)],
)
def test_read_partitions_by_timestamp_float_or_string_and_returns_nulls_once(
    spark, mixed, partition, largest
):
    database, table, source_df = mixed
    result_df = jdbc.read_jdbc(spark, database, table, partition=partition)
    assert_results_equal(result_df, source_df)
    partition_sizes = [
        size for _, size in rows_of(result_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) > 1 and max(partition_sizes) < largest * sum(
        partition_sizes
    )


@pytest.mark.parametrize("partition", ["time", "time, price, id"])
def test_null_partition_bounds_return_each_row_exactly_once(spark, mixed, partition):
    database, table, source_df = mixed
    query = f'SELECT * FROM "{table}" WHERE "time" IS NULL OR "n" < 400'
    result_df = jdbc.read_jdbc(spark, database, query=query, partition=partition)
    assert_results_equal(result_df, source_df.where("time IS NULL OR n < 400"))


@pytest.mark.parametrize("snapshot", [False, True])
def test_query_without_limit_is_materialized_once_using_all_connections(
    spark, mixed, monkeypatch, snapshot
):
    database, table, source_df = mixed
    task_counts, materialize = [], jdbc.materialize
    monkeypatch.setattr(
        jdbc,
        "materialize",
        lambda df: task_counts.append(df.rdd.getNumPartitions()) or materialize(df),
    )
    sql = f'SELECT "time", MAX("price") AS "top" FROM "{table}" WHERE "n" < 900 GROUP BY "time"'
    result_df = jdbc.query_database(
        spark, database, sql, " ", "top desc", 0, snapshot=snapshot
    )
    expected_df = (
        source_df.where("n < 900").groupBy("time").agg(F.max("price").alias("top"))
    )
    assert (
        result_df.toArrow().to_pylist()
        == expected_df.orderBy(F.desc_nulls_first("top")).toArrow().to_pylist()
    )
    assert (
        task_counts == [4]
        and "JDBC" not in get_executed_plan(result_df)
        and jdbc.list_tables(spark, database) == [table]
    )


def test_top_n_is_pushed_down_except_on_derby_or_for_string_sort_keys(spark, mixed):
    derby, table, _ = mixed
    pushdown_db = jdbc.Database(derby.url, {"pushDownLimit": "true"})
    top_n = {
        "derby": jdbc.read_top_n(spark, derby, table, "n < 25", "price desc, n", 4),
        "pushed": jdbc.read_top_n(
            spark, pushdown_db, table, "n < 25", "price desc, n", 4
        ),
        "text": jdbc.read_top_n(spark, pushdown_db, table, "n < 25", "id desc, n", 1),
    }
    assert (
        "PushedTopN: ORDER BY [price DESC NULLS FIRST, n ASC NULLS LAST] LIMIT 4"
        in get_executed_plan(top_n["pushed"])
    )
    assert "n < 25" in get_executed_plan(top_n["pushed"]) and not any(
        "catalog.database" in key for key in spark.conf.getAll
    )
    assert [row.n for row in top_n["derby"].collect()] == [0, 10, 20, 24]
    assert [row.n for row in top_n["pushed"].collect()][:4] == [0, 10, 20, 24]
    assert [row.id[0] for row in top_n["text"].collect()] == ["😀"]


def test_query_runs_in_the_database(spark, place):
    database, table = place
    jdbc.create_table(spark, database, table, ROW_SCHEMA)
    jdbc.append_jdbc(rows(spark, [7]), database, table)
    result_df = jdbc.read_jdbc(
        spark,
        database,
        query=f'SELECT "n" / 2 AS "half" FROM "{table}"',
        partition="half",
    )
    assert rows_of(result_df) == [(3,)]


def test_repr_omits_credentials():
    # Dummy password, used only in this test.
    assert "hidden" not in repr(
        jdbc.Database("jdbc:postgresql://db/x?password=hidden", {"password": "hidden"})
    )

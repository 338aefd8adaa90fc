"""Tests for catalog tables that are written by name and read with plain SQL."""

from __future__ import annotations

import uuid

import pytest

from quotehouse import jobs, schemas
from quotehouse.plans.loading import migration
from quotehouse.sources import sinks
from quotehouse.sources.named_tables import resolve_history_table, is_name, open_table
from quotehouse.sources.tables import quote_table
from tests.support import (
    at,
    make_df,
    sum_plan_metric,
    make_quote,
    make_quotes_df,
    rows_of,
)

DAYS = ["2025-01-01 10:00", "2025-01-02 10:00"]


@pytest.fixture
def database() -> str:
    return f"market_{uuid.uuid4().hex}"


def assets(session, table_name: str) -> list[str]:
    return [
        asset_id for (asset_id,) in rows_of(session.sql(f"SELECT id FROM {table_name}"))
    ]


def test_is_name_distinguishes_table_names_from_paths():
    assert all(
        map(
            is_name, ["quotes", "spark_catalog.market.quotes", "Market_1.parquet_files"]
        )
    )
    assert not any(
        map(
            is_name,
            [
                "./quotes",
                "/quotes",
                "hdfs://host/quotes",
                "quotes.parquet",
                "a-b",
                "a.b.c",
                "",
            ],
        )
    )


def test_other_session_sees_each_append_and_prunes_partitions(spark, database):
    name = f"{database}.quotes"
    reader_session = spark.newSession()
    quotes_df = make_quotes_df(
        spark, [make_quote(DAYS[0], "a", 1.0), make_quote(DAYS[1], "b", 2.0)]
    )
    assert sinks.append_table(quotes_df, name) == 2 and assets(
        reader_session, name
    ) == ["a", "b"]
    assert (
        sinks.append_table(
            quotes_df.where("id = 'b'").select(*reversed(quotes_df.columns)), name
        )
        == 1
    )
    assert assets(reader_session, name) == ["a", "b", "b"]
    one_day_df = reader_session.sql(
        f"SELECT * FROM {name} WHERE snapshot_date = '2025-01-01'"
    )
    assert (
        one_day_df.dtypes[:14] == quotes_df.dtypes
        and sum_plan_metric(one_day_df, "Scan", "numFiles") == 1
    )


def test_repeated_setup_and_failed_loads_leave_table_unchanged(
    spark, database, tmp_path
):
    history_df = make_quotes_df(spark, [make_quote(DAYS[0], "a", 1.0)])
    name = f"{database}.Quotes"
    table = migration.initialize_named_table(
        spark, database, "Quotes", history_df, str(tmp_path / "it's 100% here")
    )
    assert (
        migration.initialize_named_table(spark, database, "quotes", history_df).loads()
        == table.loads()
    )
    with pytest.raises(Exception, match="Bad row: symbol"):
        sinks.append_table(
            make_quotes_df(
                spark,
                [
                    make_quote(DAYS[0], "b", 1.0),
                    make_quote(DAYS[1], "c", 1.0, symbol=None),
                ],
            ),
            name,
        )
    with pytest.raises(ValueError, match="no column note"):
        sinks.append_table(history_df.withColumn("note", history_df["id"]), name)
    assert assets(spark, name) == ["a"] and [
        entry.name for entry in spark.catalog.listTables(database, "quotes")
    ]


def test_sql_reflects_upserts_repairs_and_schema_evolution(spark, database):
    name = f"{database}.quotes"
    table = resolve_history_table(spark, name)
    for _ in range(2):
        table.append(
            make_quotes_df(
                spark, [make_quote(DAYS[0], "a", 1.0), make_quote(DAYS[1], "b", 2.0)]
            )
        )
    original_files = spark.table(name).inputFiles()
    jobs.repair(spark, name, "dedupe")
    sinks.upsert_by_keys(
        make_quotes_df(spark, [make_quote(DAYS[1], "c", 3.0)]),
        open_table(spark, name),
        ["timestamp"],
    )
    new_df = make_quotes_df(spark, [make_quote(DAYS[1], "d", 4.0)])
    table.widen(schemas.optional(**{"links.site": schemas.TEXT})).append(
        new_df.withColumn("links.site", new_df["name"])
    )
    assert rows_of(spark.sql(f"SELECT id, `links.site` FROM {name}")) == [
        ("a", None),
        ("c", None),
        ("d", "Name"),
    ]
    assert spark.read.parquet(*original_files).count() == 4


def test_catalog_resyncs_after_missed_load_or_dropped_table(spark, database):
    name = f"{database}.quotes"
    table = resolve_history_table(spark, name)
    table.append(make_quotes_df(spark, [make_quote(DAYS[0], "a", 1.0)]))
    quote_table(spark, table.path).append(
        make_quotes_df(spark, [make_quote(DAYS[0], "by folder", 1.0)])
    )
    assert assets(spark, open_table(spark, name).name) == ["a", "by folder"]
    spark.sql(f"DROP TABLE {name}")
    assert rows_of(jobs.query_table(spark, name, f"SELECT count(*) FROM {name}")) == [
        (2,)
    ]


def test_supports_null_timestamps_and_tables_without_timestamp_column(spark, database):
    df = make_df(
        spark, [(None, "a"), (at(DAYS[0]), "b")], "timestamp timestamp_ntz, id string"
    )
    for name, source_df in {
        f"{database}.timed": df,
        f"{database}.plain": df.drop("timestamp"),
    }.items():
        assert [
            sinks.insert_ignore(source_df, name, ["id"]),
            sinks.append_table(source_df, name),
        ] == [2, 2]
        open_table(spark, name).compact()
        assert assets(spark, name) == ["a", "a", "b", "b"]


def test_third_party_table_accepts_appends_by_column_name_but_is_never_replaced(
    spark, database
):
    name = f"{database}.theirs"
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(
        f"CREATE TABLE {name} (id string, note string, rank int) USING json PARTITIONED BY (rank)"
    )
    assert (
        sinks.append_table(make_df(spark, [(1, "a")], "rank int, id string"), name) == 1
    )
    with pytest.raises(ValueError, match="another table"):
        resolve_history_table(spark, name).create()
    assert rows_of(spark.table(name)) == [("a", None, 1)]

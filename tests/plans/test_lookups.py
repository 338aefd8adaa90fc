from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotehouse import cli, schemas
from quotehouse.plans.lookups import bulk, sql, stored
from quotehouse.sources import datasets
from quotehouse.sources.tables import quote_table
from tests.support import (
    assert_results_equal,
    at,
    make_df,
    sum_plan_metric,
    make_quote,
    make_quotes_df,
    rows_of,
    run_sql,
    write_part,
)


def lookup(
    lookup_id: int,
    asset_id: str | None,
    from_ts: str | None = None,
    to_ts: str | None = None,
) -> dict:
    return {
        "lookup_id": lookup_id,
        "id": asset_id,
        "from_ts": from_ts and at(from_ts),
        "to_ts": to_ts and at(to_ts),
    }


@pytest.mark.parametrize(
    "sizes",
    [{"fan_out": 3}, {"fan_out": 4, "task_rows": 60}],
    ids=["all levels", "huge answers"],
)
def test_lookup_results_do_not_depend_on_block_sizes(spark, odd_folder, sizes):
    result_df = bulk.answer_lookups(
        datasets.lookups(spark, odd_folder), datasets.quotes(spark, odd_folder), **sizes
    )
    assert_results_equal(result_df, run_sql(sql.BULK_QUOTE_LOOKUPS, odd_folder))


def test_lookup_command_matches_full_table_scan(spark, odd_folder, tmp_path):
    table = datasets.copy_quotes_table(spark, odd_folder)
    lookups_path = datasets.get_dataset_path(odd_folder, "quote_lookups")
    cli.main(
        [
            "lookup",
            "--source",
            table.path,
            "--lookups",
            lookups_path,
            "--output",
            str(tmp_path / "answers"),
        ]
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "answers")),
        run_sql(sql.BULK_QUOTE_LOOKUPS, odd_folder),
    )


@pytest.mark.parametrize(
    ("ranges", "expected"),
    [
        ([(None, "2025-01-02"), ("2025-01-06 23:59:59.999999", None)], [1, 2, 6, 7]),
        ([("2025-01-03", "2025-01-03"), ("2025-01-03", "2025-01-05")], [3, 5]),
        (
            [
                ("0001-01-01", "2024-12-31"),
                ("2025-01-08", "9999-12-31"),
                ("2025-01-04", "2025-01-04"),
            ],
            [],
        ),
        ([], []),
    ],
    ids=["open ends", "one start twice", "beside the stored days", "no lookups"],
)
def test_get_requested_days(spark, ranges, expected):
    lookups_df = make_df(
        spark,
        [lookup(lookup_id, "a", *bounds) for lookup_id, bounds in enumerate(ranges)],
        schemas.LOOKUP,
    )
    days = stored.get_requested_days(
        lookups_df, {f"2025-01-0{day}" for day in (1, 2, 3, 5, 6, 7)}
    )
    assert (
        days == [f"2025-01-0{day}" for day in expected]
        and stored.get_requested_days(lookups_df, set()) == []
    )


def test_lookups_prune_partitions_and_parquet_pages(spark, tmp_path, monkeypatch):
    table = quote_table(spark, str(tmp_path / "quotes"))
    # Synthetic data: 20,000 assets on each of six days.
    quotes_df = spark.range(120_000).selectExpr(
        "id AS index",
        "TIMESTAMP_NTZ '2025-01-01' + INTERVAL 1 DAY * (id % 6) AS timestamp",
        "string(id DIV 6) AS id",
    )
    table.append(
        quotes_df.withColumns(
            {"rank": F.lit(1), "symbol": F.lit("SYM"), "name": F.lit("Name")}
        )
    )
    lookup_rows = [
        lookup(1, "77", "2025-01-02", "2025-01-03"),
        lookup(2, None),
        lookup(3, "5", "2025-01-06", "2025-01-05"),
    ]
    monkeypatch.setattr(bulk, "answer_lookups", lambda lookups, quotes: quotes)
    scanned_df = stored.run_lookups_on_table(
        make_df(spark, lookup_rows, schemas.LOOKUP), table
    )
    assert rows_of(scanned_df.select("index")) == [(463,), (464,)]
    assert (
        len(scanned_df.inputFiles()) == 2
        and sum_plan_metric(scanned_df, "Scan", "numOutputRows") <= 4000
    )

    # Too many asset IDs to push down to the scan as an IN filter.
    asset_ids_df = spark.range(0, 30_000, 10).selectExpr("string(id) AS id")
    assert_results_equal(
        stored.get_asset_histories(asset_ids_df, table),
        table.read().where("id LIKE '%0'"),
    )


def test_full_histories_preserve_duplicates_and_added_columns(spark, tmp_path):
    table = quote_table(spark, str(tmp_path / "quotes")).widen(
        schemas.optional(**{"links.site": schemas.TEXT})
    )
    quotes_df = make_quotes_df(
        spark,
        [
            make_quote("2025-01-01", asset_id, 1.0)
            for asset_id in ("it's", "it's", "IT'S", "b")
        ],
    )
    table.append(quotes_df.withColumn("links.site", F.lit("site")))
    write_part(
        tmp_path,
        "quote_lookups",
        [lookup(1, "it's", "2026-01-01"), lookup(2, "it's"), lookup(3, None)],
    )
    lookups_path = datasets.get_dataset_path(tmp_path, "quote_lookups")
    output_path = str(tmp_path / "histories")
    cli.main(
        [
            "lookup",
            "--whole",
            "--source",
            table.path,
            "--lookups",
            lookups_path,
            "--output",
            output_path,
        ]
    )
    assert (
        rows_of(spark.read.parquet(output_path).select("id", "`links.site`"))
        == [("it's", "site")] * 2
    )

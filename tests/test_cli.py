"""End-to-end CLI tests, from argument parsing to output tables."""

from __future__ import annotations

import json
import re
import shlex
from datetime import date, timedelta

import pytest

from quotehouse import catalog, cli, jobs, schemas
from quotehouse.sources import datasets, jdbc
from tests.support import (
    make_arrow_table,
    make_quote,
    record,
    make_response,
    rows_of,
    write_part,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, with ``~`` expanded to ``tmp_path``, and returns its stdout."""
    write_part(
        tmp_path,
        "api_responses",
        [make_response("r", "2025-01-02", [record("a"), record("b", rank="2"), None])],
    )

    def run_command(command: str) -> str:
        cli.main(shlex.split(command.replace("~", str(tmp_path))))
        return capsys.readouterr().out

    return run_command


def test_setup_load_repair_query_and_export(spark, tmp_path, run):
    write_part(
        tmp_path, "asset_quotes", [make_quote("2025-01-01", "it's", 3.0, index=9)] * 2
    )
    run("setup --data ~/data --history ~/asset_quotes.parquet")
    load_output = run(
        "load --source ~/api_responses.parquet --target ~/data/asset_quotes.parquet --quarantine ~/bad"
    )
    assert "loaded=2, set_aside=1" in load_output
    assert "Rewrote 1 days" in run(
        "repair --target ~/data/asset_quotes.parquet --step dedupe"
    )
    [obsolete_dir] = run("compact --target ~/data/asset_quotes.parquet").splitlines()
    assert re.search(
        r"load=00000001-append-\w+/snapshot_date=2025-01-01$", obsolete_dir
    )

    run(
        "query --data ~/data --sql 'SELECT index, IDENTIFIER(:shown) FROM asset_quotes WHERE id <> :hidden'"
        " --column shown=id --value hidden=b --where 'index > 0' --order-by 'index desc' --limit 0 --output ~/result"
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "result"))) == [
        (9, "it's"),
        (10, "a"),
    ]
    assert "2025-01-02" in run("report --data ~/data --name top_ten_per_day")
    run("export --source ~/data/asset_quotes.parquet --target ~/export")
    assert spark.read.json(str(tmp_path / "export")).count() == 3


def test_all_loaders_write_to_the_history_table(spark, tmp_path, run):
    target_args = "--target ~/data/asset_quotes.parquet"
    run("setup --data ~/data")
    assert "loaded=2" in run(
        "transform --source ~/api_responses.parquet --target ~/handoff"
    )
    assert "loaded=2" in run(
        f"load-text --from-handoff --source ~/handoff {target_args} --quarantine ~/bad"
    )
    write_part(
        tmp_path,
        "flawless",
        make_arrow_table(
            [make_response("s", "2025-01-03", [record("c")])], schemas.RESPONSE
        ),
    )
    assert "loaded=1" in run(
        f"load --strict --source ~/flawless.parquet {target_args} --quarantine ~/refused"
    )
    assert rows_of(
        datasets.quotes(spark, str(tmp_path / "data")).select("index", "id")
    ) == [
        (0, "c"),
        (1, "a"),
        (2, "b"),
    ]
    assert "2025-01-03" in run("report --data ~/data --name top_ten_per_day")

    with jdbc.trial_table(spark, "quotes") as (database, table):
        url_args = f"--jdbc-url {database.url}"
        table_name = f"market.{table}"
        load_output = run(
            f"load-text-database --from-handoff --source ~/handoff {url_args} --table {table_name} --quarantine ~/bad"
        )
        assert "loaded=2" in load_output
        sql = f"SELECT * FROM {jdbc.quote_table_name(table_name)}"
        run(
            f"query-database {url_args} --sql '{sql}' --order-by 'rank desc' --limit 1 --output ~/result"
        )
    assert rows_of(spark.read.parquet(str(tmp_path / "result")).select("id")) == [
        ("b",)
    ]


def test_load_database_and_scan(spark, tmp_path, run):
    with jdbc.trial_table(spark, "quotes") as (database, table):
        (tmp_path / "database.args").write_text(
            f"--jdbc-url\n{database.url}\n--table\n{table}\n--connections\n2"
        )
        assert "loaded=2" in run(
            "load-database @~/database.args --source ~/api_responses.parquet --quarantine ~/bad"
        )
        run(
            "scan @~/database.args --partition index --where 'rank > 1' --select 'id, rank' --output ~/result"
        )
        run(
            "scan @~/database.args --order-by 'rank desc' --limit 1 --select 'id, rank' --output ~/last"
        )
    for output_dir in ("result", "last"):
        assert rows_of(spark.read.parquet(str(tmp_path / output_dir))) == [("b", 2)]


def test_named_table_setup_sync_and_query(spark, tmp_path, run):
    run("setup-table --database commands --table quotes --location ~/named")
    with jdbc.trial_table(spark, "quotes") as (database, table):
        jdbc_args = f"--jdbc-url {database.url} --table {table}"
        run(
            f"load-database {jdbc_args} --source ~/api_responses.parquet --quarantine ~/bad"
        )
        assert "loaded=2" in run(f"sync {jdbc_args} --target commands.quotes")
    assert "loaded=2" in run(
        "load --source ~/api_responses.parquet --target commands.quotes --quarantine ~/bad"
    )
    run(
        "query-table --source commands.quotes --sql 'SELECT index FROM commands.quotes' --output ~/result"
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "result"))) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_run_daily_reads_api_key_from_environment(spark, tmp_path, run, monkeypatch):
    command = f"run-daily --data ~/data --url file://~/{{api_key}}.json --first-day {date.today() - timedelta(days=2)}"
    monkeypatch.delenv(jobs.API_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=jobs.API_KEY_VARIABLE):
        run(command)

    # Dummy API key, used only in this test.
    monkeypatch.setenv(jobs.API_KEY_VARIABLE, "made-up-key")
    (tmp_path / "made-up-key.json").write_text(json.dumps({"data": [record("a")]}))
    assert "made-up-key" not in run(command)
    assert set(
        rows_of(datasets.quotes(spark, str(tmp_path / "data")).select("id"))
    ) == {("a",)}


@pytest.mark.parametrize(
    "line", ["repair --target ~/mistyped --step thin", "report --data ~ --name unknown"]
)
def test_invalid_arguments_raise_value_error(run, line):
    with pytest.raises(ValueError):
        run(line)


def test_list_shows_every_report_with_its_docstring(run):
    listing = run("list")
    assert all(
        f" {name} " in listing and query.__doc__ in listing
        for name, query in catalog.all_queries().items()
    )

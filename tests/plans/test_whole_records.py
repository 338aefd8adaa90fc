"""Test that undeclared fields are preserved by the individual steps and by the schema-evolving load."""

from __future__ import annotations

import pytest

from quotehouse import jobs
from quotehouse.plans.steps import queries as steps
from quotehouse.sources import datasets
from quotehouse.sources.tables import Table, quote_table
from tests.support import (
    at,
    make_quote,
    make_quotes_df,
    record,
    make_response,
    rows_of,
    write_part,
)

RECORDS = [
    {
        "id": "a",
        "name": "A",
        "timestamp": 5,
        "links": {"social": {"chat": "c"}},
        "tokens": {"999": ["0x1"]},
    },
    {
        "Id": "b",
        "Name": "B",
        "Links": {"Site": "s"},
        "neverSeen": {"before": 1e3},
        "empty": {},
    },
    {"id": "c", "name": "C", "tokensCount": 0, "pos": "own"},
    None,
]


def collect_non_null_fields(df) -> list[dict]:
    rows = (
        df.orderBy("pos").drop("request_id", "pos", "fetched_at").toArrow().to_pylist()
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_evolved_table_accepts_original_schema_and_preserves_new_columns(
    spark, tmp_path
):
    history_table = quote_table(spark, str(tmp_path / "quotes"))
    landing_path = datasets.get_dataset_path(tmp_path, "api_responses")
    history_table.append(make_quotes_df(spark, [make_quote("2025-01-02", "old", 1.0)]))
    feed_records = [
        record("a", Links={"site": "s"}, tags=["x"], load=1),
        record("clash", ID="x", lost=1),
        record(None, lost=1),
    ]
    write_part(
        tmp_path,
        "api_responses",
        [make_response("r", "2025-01-02 01:00", feed_records)],
    )

    report = jobs.load_widening(
        spark, landing_path, history_table.path, str(tmp_path / "rejects")
    )
    assert (report.loaded, report.set_aside) == (1, 2)
    assert rows_of(
        Table.open(spark, str(tmp_path / "rejects")).read().select("reason")
    ) == [("id",), ("key_clash",)]
    history_table.append(
        make_quotes_df(spark, [make_quote("2025-01-02", "plain", 1.0)])
    )
    with pytest.raises(ValueError, match="would lose"):
        history_table.replace(history_table.read().drop("tags"))

    assert history_table.compact() == ["2025-01-02"]
    evolved_df = Table.open(spark, history_table.path).read()
    assert evolved_df.columns[14:] == ["links.site", "load_", "tags"]
    assert rows_of(evolved_df.select("id", "`links.site`", "load_", "tags")) == [
        ("a", "s", "1", '["x"]'),
        ("old", None, None, None),
        ("plain", None, None, None),
    ]

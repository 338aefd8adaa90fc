"""Tests that every job that reads or rewrites the history table preserves columns added by schema evolution."""

from __future__ import annotations

import pytest

from quotehouse import jobs
from quotehouse.sources import datasets, sinks
from quotehouse.sources.tables import quote_table
from tests.support import (
    make_quote,
    make_quotes_df,
    record,
    make_response,
    rows_of,
    write_part,
)

# Two of these field names collide with temporary columns created by the repair jobs.
EXTRA_FIELDS = {
    "note": "hello",
    "links": {"site": "x"},
    "copies": "many",
    "day": "sunny",
}
ADDED_COLUMNS = "note, `links.site`, copies, day"


def test_jobs_preserve_added_column_values(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    rejects_path = str(tmp_path / "rejects")
    target_path = datasets.get_dataset_path(data_dir, "asset_quotes")
    landing_path = datasets.get_dataset_path(tmp_path, "api_responses")
    timestamps = ["2025-01-01 09:00", "2025-01-01 10:00", "2025-06-01"]
    quote_table(spark, target_path).append(
        make_quotes_df(spark, [make_quote(ts, "a", 1.0) for ts in timestamps])
    )
    write_part(
        tmp_path,
        "api_responses",
        [
            make_response(
                "r", timestamps[1], [record("a", supply="nan", **EXTRA_FIELDS)]
            )
        ],
    )
    corrected_row = {
        "timestamp": f"{timestamps[1]}:00",
        "id": "a",
        "rank": "1",
        "symbol": "S",
        "name": "N",
        "supply": "nan",
    }
    write_part(
        tmp_path, "staged_records", [{"record_id": 1, "batch_id": 1, **corrected_row}]
    )

    steps = {
        "widen": lambda: jobs.load_widening(
            spark, landing_path, target_path, rejects_path
        ),
        "dedupe": lambda: jobs.repair(spark, target_path, "dedupe"),
        "reload": lambda: jobs.reload(spark, landing_path, target_path),
        "upsert": lambda: jobs.upsert(
            spark,
            datasets.get_dataset_path(tmp_path, "staged_records"),
            target_path,
            f"{rejects_path}-staged",
        ),
        **{
            step: lambda step=step: jobs.repair(spark, target_path, step)
            for step in ("scrub", "thin", "renumber")
        },
    }
    for name, run_step in steps.items():
        files_before = quote_table(spark, target_path).read(["2025-01-01"]).inputFiles()
        run_step()
        assert (
            quote_table(spark, target_path).read(["2025-01-01"]).inputFiles()
            != files_before
        ), name
        result_df = jobs.query(
            spark,
            data_dir,
            f"SELECT {ADDED_COLUMNS} FROM asset_quotes",
            where="note IS NOT NULL",
        )
        assert rows_of(result_df) == [("hello", "x", "many", "sunny")], name

    jobs.setup(spark, str(tmp_path / "moved"), history=target_path)
    jobs.export(
        spark,
        datasets.get_dataset_path(tmp_path / "moved", "asset_quotes"),
        str(tmp_path / "export"),
    )
    assert rows_of(
        spark.read.json(str(tmp_path / "export")).select("note").dropna()
    ) == [("hello",)]
    with pytest.raises(ValueError, match="would lose its added columns"):
        sinks.upsert_by_keys(
            make_quotes_df(spark, [make_quote(timestamps[1], "a", 1.0)]),
            quote_table(spark, target_path),
            ["timestamp"],
        )

"""Tests for index assignment in an incremental load whose batch spans multiple tasks."""

from __future__ import annotations

import random

from quotehouse import jobs
from quotehouse.sources import datasets
from quotehouse.sources.tables import quote_table
from tests.support import (
    at,
    make_quote,
    make_quotes_df,
    record,
    make_response,
    rows_of,
    write_part,
)


def test_new_row_indexes_match_sequential_reference(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    # Responses share timestamps and contain duplicate assets, and some records have a null asset id.
    timestamps = [f"2025-01-01 1{hour}:00" for hour in range(6)]
    assets = [None, *(f"asset-{n}" for n in range(90))]
    api_calls = [
        (rng.choice(timestamps), f"call-{n}", rng.choices(assets, k=70))
        for n in range(16)
    ]
    responses = [
        make_response(request_id, ts, list(map(record, asset_ids)))
        for ts, request_id, asset_ids in api_calls
    ]
    for part in (responses[:10], responses[6:]):
        write_part(tmp_path, "api_responses", part)

    expected = {(at(ts), asset): 50 for ts in timestamps[::2] for asset in assets[1::3]}
    table = quote_table(session, str(tmp_path / "quotes"))
    table.append(
        make_quotes_df(
            session, [make_quote(ts, asset, 1.0, index=50) for ts, asset in expected]
        )
    )
    batch_keys = dict.fromkeys(
        (at(ts), asset)
        for ts, _, asset_ids in sorted(api_calls)
        for asset in asset_ids
        if asset
    )
    expected |= {
        key: index
        for index, key in enumerate(
            (key for key in batch_keys if key not in expected), 51
        )
    }

    landing_path = datasets.get_dataset_path(tmp_path, "api_responses")
    jobs.ingest(
        session,
        landing_path,
        table.path,
        str(tmp_path / "quarantine"),
        str(tmp_path / "progress"),
    )
    assert rows_of(table.read().select("timestamp", "id", "index")) == sorted(
        (*key, n) for key, n in expected.items()
    )

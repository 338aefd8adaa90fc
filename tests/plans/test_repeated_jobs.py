"""Tests for job reruns. The feed's API key is a dummy value."""

from __future__ import annotations

import json
import math

from quotehouse import schemas
from quotehouse.plans.loading import daily_run
from quotehouse.sources import datasets, jdbc
from quotehouse.sources.feed import FeedConfig
from quotehouse.sources.tables import Table
from tests.support import assert_results_equal, at, make_df, record, rows_of, run_sql


def test_next_run_retries_failed_request_exactly_once(spark, tmp_path, monkeypatch):
    requests_df = make_df(
        spark,
        [("r", at("2025-01-01 22:00"), "listing", "https://feed.example")],
        schemas.REQUEST,
    )

    def run_job(status: int, body: str) -> list[tuple]:
        feed = FeedConfig(
            "made-up", max_attempts=1, tasks=1, transport=lambda *_: (status, body)
        )
        return rows_of(
            daily_run.run_due_requests(
                requests_df, feed, str(tmp_path), at("2025-01-03")
            ).select("answered", "caught_up")
        )

    valid_body = json.dumps({"data": [record("a")]})
    parsed_counts = []
    original_parse = daily_run.parse_envelopes
    monkeypatch.setattr(
        daily_run,
        "parse_envelopes",
        lambda df, **kwargs: parsed_counts.append(df.count())
        or original_parse(df, **kwargs),
    )
    assert [
        run_job(503, "busy"),
        run_job(200, valid_body),
        run_job(200, valid_body),
    ] == [[(0, 0)], [(1, 1)], [(1, 1)]]
    assert sum(parsed_counts) == 2
    assert rows_of(datasets.quotes(spark, str(tmp_path)).select("id")) == [("a",)]
    assert rows_of(datasets.responses(spark, str(tmp_path)).select("request_id")) == [
        ("r",),
        ("r#retry1",),
    ]

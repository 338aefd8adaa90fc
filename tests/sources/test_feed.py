"""Tests for feed requests, using stub transports, local files and a dummy API key."""

from __future__ import annotations

import io
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError

import pytest

from quotehouse.sources import feed
from quotehouse.sources.feed import FeedConfig
from quotehouse.sources.feed_source import RequestQueue, stream_responses
from tests.support import make_df, get_executed_plan, rows_of

API_KEY = "made-up/key 1"
SCHEMA = "request_id string, url string"
REQUEST = {"request_id": "r", "url": "https://feed.example/assets?apiKey={api_key}"}


def make_stub_feed(*outcomes) -> FeedConfig:
    remaining = iter(outcomes)

    def transport(url, _timeout, _request):
        outcome = next(remaining)
        if isinstance(outcome, type):
            raise outcome(url)
        return outcome, f"you asked {url}"

    return FeedConfig(API_KEY, max_attempts=3, backoff=0, transport=transport)


@pytest.mark.parametrize(
    ("answers", "status", "attempts"),
    [
        ([200], 200, 1),
        ([404], 404, 1),
        ([429, TimeoutError, 200], 200, 3),
        ([503] * 3, 503, 3),
        ([OSError] * 3, None, 3),
    ],
)
def test_retries_only_transient_failures_up_to_max_attempts(answers, status, attempts):
    response = make_stub_feed(*answers).call(REQUEST)
    assert (response["status"], response["attempts"]) == (status, attempts)
    assert response["body"] == (status and f"you asked {REQUEST['url']}")


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(feed.time, "sleep", delays.append)
    FeedConfig(
        API_KEY, max_attempts=4, backoff=0.5, transport=lambda *_: (503, "")
    ).call(REQUEST)
    assert delays == [0.5, 1.0, 2.0]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_forbidden(url, timeout):
        raise HTTPError(url, 403, "Forbidden", Message(), io.BytesIO(b"no"))

    monkeypatch.setattr(feed, "urlopen", raise_forbidden)
    assert feed.http_get("https://feed.example", 1, {}) == (403, "no")


def test_api_key_is_not_leaked_in_errors_repr_or_query_plan(spark):
    with pytest.raises(RuntimeError) as exc_info:
        make_stub_feed(ZeroDivisionError).call(REQUEST)
    responses_df = feed.fetch_snapshots(
        make_df(spark, [REQUEST], SCHEMA), FeedConfig(API_KEY)
    )
    assert (
        "made-up"
        not in f"{exc_info.value} {FeedConfig(API_KEY)} {get_executed_plan(responses_df)}"
    )


def test_restart_skips_requests_with_landed_responses(spark, tmp_path: Path):
    def make_requests(*request_ids):
        return make_df(
            spark,
            [(n, f"file://{tmp_path}/{n}-{{api_key}}") for n in request_ids],
            SCHEMA,
        )

    config = FeedConfig("secret", max_attempts=1, tasks=2)
    landing_path = str(tmp_path / "landing")
    (tmp_path / "a-secret").write_text("first")
    feed.land_responses(make_requests("a", "absent"), config, landing_path)
    for request_id in "abc":
        (tmp_path / f"{request_id}-secret").write_text("second")
    landed_df = feed.land_responses(
        make_requests("a", "absent", "b", "c"), config, landing_path, wave_size=1
    )
    assert rows_of(landed_df.select("request_id", "status", "body")) == [
        ("a", 200, "first"),
        ("absent", None, None),
        ("b", 200, "second"),
        ("c", 200, "second"),
    ]


def make_logging_feed(folder: Path, max_calls: int) -> FeedConfig:
    """Return a stub feed that writes a marker file per call and raises once ``max_calls`` markers exist."""

    def transport(_url, _timeout, request):
        call_count = len(list(folder.glob("call-*")))
        if call_count == max_calls:
            raise MemoryError("stopped")
        (folder / f"call-{request['request_id']}-{call_count}").touch()
        return 200, "fine"

    return FeedConfig(API_KEY, max_attempts=1, threads=1, tasks=1, transport=transport)


def test_failure_preserves_landed_batches(spark, tmp_path: Path):
    requests_df = make_df(spark, [(str(n), "") for n in range(20)], SCHEMA)
    landing_path = str(tmp_path / "landing")
    with pytest.raises(Exception, match="stopped"):
        feed.land_responses(
            requests_df, make_logging_feed(tmp_path, 19), landing_path, wave_size=10
        )
    landed_ids = [
        request_id
        for (request_id,) in rows_of(
            feed.read_landed_responses(spark, landing_path).select("request_id")
        )
    ]
    assert 0 < len(landed_ids) < 20
    assert (
        feed.land_responses(
            requests_df, make_logging_feed(tmp_path, 99), landing_path, wave_size=10
        ).count()
        == 20
    )
    assert all(
        len(list(tmp_path.glob(f"call-{request_id}-*"))) == 1
        for request_id in landed_ids
    )


def test_stream_fetches_each_request_once_and_resumes_from_checkpoint(
    spark, tmp_path: Path
):
    queue = RequestQueue.write(
        make_df(spark, [(str(n), "") for n in range(40)], SCHEMA),
        str(tmp_path / "queue"),
        4,
        1,
    )
    ids_by_batch = {}

    def run(stop_at: int | None) -> None:
        def collect_batch(batch_df, batch_id: int) -> None:
            if batch_id == stop_at:
                raise OSError("stopped")
            ids_by_batch[batch_id] = [int(row.request_id) for row in batch_df.collect()]

        responses_df = stream_responses(
            spark, queue, make_logging_feed(tmp_path, 99).caller()
        )
        query = (
            responses_df.writeStream.option(
                "checkpointLocation", str(tmp_path / "progress")
            )
            .foreachBatch(collect_batch)
            .start()
        )
        try:
            query.processAllAvailable()
            assert (
                "made-up"
                not in f"{query.lastProgress} {query._jsq.explainInternal(True)}"
            )
        finally:
            query.stop()

    with pytest.raises(Exception, match="stopped"):
        run(stop_at=2)
    run(stop_at=None)
    assert list(ids_by_batch) == [0, 1, 2, 3] and sorted(
        sum(ids_by_batch.values(), [])
    ) == list(range(40))
    assert len(list(tmp_path.glob("call-*"))) == 40

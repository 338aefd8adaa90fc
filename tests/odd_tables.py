"""Small test tables covering the data quality issues that the jobs must handle.

All data is synthetic, including the deliberately malformed response bodies. The date range spans
the end of daylight saving time in both Helsinki and the test session's time zone.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from quotehouse import schemas
from tests.support import at, make_quote, record

START = at("2025-10-01")
DAYS = 38
OUTAGE_DAYS = (8, 9, 27)
URL = "https://feed.example/{api_key}"
SKEWED_ASSET = "alpha"
ASSETS = {
    SKEWED_ASSET: ("ALP", "Alpha"),
    "Alpha": (" alp ", "Alpha 100% Token"),
    "": ("", ""),
    "o'brien": ("OB", 'O\'Brien "quoted"\nsecond line'),
    "under_score": ("nan", " under_score "),
    "x' OR '1'='1": ("OB", "x' OR '1'='1"),
    "ünï-😀": ("Ü", "Ünï Token 😀"),
    "￮": ("ü", "Wide"),
    **{f"plain-{number}": (f"P{number}", f"Plain {number}") for number in range(6)},
}
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -3.5)
EDGE_CASE_NUMBER_STRINGS = (
    *(
        "7",
        " 7 ",
        "+7",
        "7.9",
        "-7.9",
        "7.",
        ".5",
        ".",
        "1e3",
        "1E-2",
        "2147483648",
        "-2147483648",
        "2147483647.9",
    ),
    *(
        "",
        " ",
        "N/A",
        "1,234.5",
        "nan",
        "-NaN",
        "INF",
        "-Infinity",
        "1.5d",
        "0x1p3",
        "1e999",
        "\t7",
        "7\n",
        "٧",
        None,
    ),
)
EDGE_CASE_TIMESTAMP_STRINGS = (
    *(
        "2025-11-02 01:30:00",
        " 2025-11-02 01:30:00.5 ",
        "2025-03-09 02:30:00.000001",
        "2025-11-02 01:30:00.123456789",
    ),
    *(
        "02-11-2025 01:30:00",
        "2025-02-30 00:00:00",
        "2025-11-02 24:00:00",
        "2025-11-02T01:30:00",
        "2025-11-02",
    ),
    *("2025-11-02 01:30:00Z", "", "NaT", "nan", None),
)


def build() -> dict[str, list[dict]]:
    quotes = _make_quotes(random.Random(1))
    responses = _make_responses(quotes[-1]["timestamp"])
    return {
        "asset_quotes": quotes,
        "api_responses": responses,
        "fetch_requests": _make_requests(responses),
        "staged_records": _make_staged_records(quotes),
        "column_batches": _make_column_batches(quotes),
        "quote_lookups": _make_lookups(random.Random(2), quotes),
    }


def _make_quotes(rng: random.Random) -> list[dict]:
    rows, prices = [], dict.fromkeys(ASSETS, 10.0)

    def add_quote(asset: str, timestamp: datetime, day: int) -> None:
        if asset != "plain-0" and not (asset == "plain-1" and 12 <= day <= 20):
            prices[asset] *= math.exp(rng.gauss(0, 0.05))
        price = prices[asset] * (
            100 if rng.random() < 0.02 and asset != "plain-0" else 1
        )
        symbol, name = ASSETS[asset]
        row = make_quote(
            timestamp,
            asset,
            price,
            index=rng.choice([len(rows) + 1, len(rows) % 5]),
            rank=rng.choice([1, 2, 10, 11, 100, 101, 1000, 1001]),
            symbol=symbol + ("2" if day % 15 == 14 else ""),
            name=name,
            supply=1000.0 + day,
            maxsupply=rng.choice([None, 1020.0, 5000.0]),
            marketcapusd=rng.choice([price * 1000, price * 1000, 5000.0]),
            volumeusd24hr=rng.choice([1.0, 2.0, rng.random() * 1e6]),
            changepercent24hr=rng.gauss(0, 8),
            vwap24hr=price,
            explorer=rng.choice(
                [
                    None,
                    "",
                    "nan",
                    "NaN",
                    " nan",
                    "https://example.org/a",
                    "https://example.org/a",
                ]
            ),
        )
        rows.append(
            row
            | {
                column: rng.choice(EDGE_CASE_NUMBERS)
                for column in schemas.MEASURES
                if rng.random() < 0.06
            }
        )
        if rng.random() < 0.15:
            rows.append(
                rows[-1]
                | rng.choice(
                    [{}, {"index": 0}, {"priceusd": price * 2}, {"explorer": None}]
                )
            )

    for day in (day for day in range(DAYS) if day not in OUTAGE_DAYS):
        midnight = START + timedelta(days=day)
        for asset_index, asset in enumerate(ASSETS):
            if (
                rng.random() > 0.06
                and not (asset_index == 12 and day < 32)
                and not (asset_index == 13 and day > 15)
            ):
                add_quote(asset, midnight + timedelta(hours=21, minutes=30), day)
        for offset in (
            0,
            1,
            599_999_999,
            600_000_000,
            *(rng.randrange(10**9) for _ in range(day % 4 * 5)),
        ):
            add_quote(SKEWED_ASSET, midnight + timedelta(microseconds=offset), day)
    add_quote(SKEWED_ASSET, START + timedelta(days=DAYS, microseconds=-1), DAYS)
    return rows


def _make_response_bodies() -> list[str | None]:
    def make_body(*records) -> str:
        return json.dumps({"timestamp": 1, "data": records})

    def make_token_record(asset: str, *addresses) -> dict:
        return record(asset, tokens={"1": addresses})

    common_fields = '"symbol":"S","name":"N"'
    return [
        make_body(
            record(SKEWED_ASSET),
            record("Alpha", priceUsd="2"),
            record(SKEWED_ASSET, priceUsd="3"),
            None,
        ),
        make_body(
            *(
                record(f"ranked-{n}", rank=text)
                for n, text in enumerate(EDGE_CASE_NUMBER_STRINGS)
            )
        ),
        make_body(
            *(
                record(f"priced-{n}", priceUsd=text)
                for n, text in enumerate(EDGE_CASE_NUMBER_STRINGS)
            )
        ),
        make_body(
            {key.upper(): value for key, value in record("shouting").items()},
            record("own-time", timestamp="x"),
        ),
        make_body(
            record("clash", PriceUSD="2"),
            record("clash-extra", extra=1, Extra=2),
            {},
            record(None),
        ),
        make_body(
            record("no-symbol", symbol=None),
            {"id": "no-name", "rank": 1, "symbol": "S"},
            record("", name=""),
        ),
        make_body(
            record("mixed"),
            5,
            "text",
            json.dumps(record("in-a-string")),
            [record("in-a-list")],
            True,
        ),
        make_body(
            record(
                "nested",
                links={
                    "a": {"b": {"c": 1.5, "d": [1, {"e": 2}]}, "none": {}},
                    "A": None,
                },
                tags=[],
            )
        ),
        make_body(
            record("dotted", **{"a.b": 1, "a": {"b": 2}}),
            record("cased", a={"B": 1, "b": 2}),
        ),
        make_body(
            record(
                "tricky",
                name='{"a": 1.50}',
                symbol='":1.5,',
                explorer="\\",
                flag=False,
                note="'ü\n😀'",
            )
        ),
        make_body(
            make_token_record("chain-a", "0xAB"),
            make_token_record("chain-b", "0xab", "0xcd"),
            make_token_record("chain-c", "0xCD", 7, None, "0x00"),
        ),
        make_body(
            make_token_record("zeros", "0x000"),
            make_token_record("alone", "0xef"),
            record("none", tokens=None),
        ),
        make_body(record("other-chain", tokens={"2": ["0xab"], "3": "x"})),
        make_body(
            record("listed", tokens=["0xab"]),
            record("text", tokens='{"1":["0xab"]}'),
            record("n", tokensCount=2),
        ),
        f'{{"data":[{{"id":"bare","rank":7,{common_fields},"priceUsd":1.25e2,"supply":-0.5}}]}}',
        f'{{"data":[{{"id":"long","rank" : 12345678.5,{common_fields}}}, {{"id":"twice","id":"again","rank":"1",{common_fields}}}]}}',
        f' {{ "other" : {{"data": 1}} ,\n "data" : [ {{"id":"spaced","rank":"1",{common_fields}}} ] }} ',
        *(
            '{"data":[]}',
            '{"data":null}',
            '{"data":{"id":"a"}}',
            '{"data":"[]"}',
            '{"data":7}',
            '{"Data":[]}',
        ),
        *(
            '{"error":"x"}',
            "[]",
            '[{"data":[]}]',
            "null",
            "7",
            '"data"',
            "<html>",
            "",
            " ",
            None,
        ),
        *(
            '{"data":[{"id":"cut',
            '{"data":[]} trailing',
            '{"data":[]},{"data":[]}',
            "{'data':[]}",
            '{"data":[01]}',
        ),
    ]


def _make_responses(watermark: datetime) -> list[dict]:
    first_fetched_at = START + timedelta(days=DAYS - 1, hours=21, minutes=30)
    intervals = [
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
        timedelta(minutes=15),
        timedelta(hours=2),
    ]
    delays = [
        timedelta(0),
        timedelta(minutes=10),
        timedelta(minutes=15),
        timedelta(minutes=16),
        timedelta(days=2),
    ]
    rows, fetched_at = [], first_fetched_at
    for i, body in enumerate(_make_response_bodies()):
        status = None if body is None else (200, 200, 500, 500, 500, 429, 200)[i % 7]
        timestamps = {
            "fetched_at": fetched_at,
            "landed_at": fetched_at + delays[i % len(delays)],
        }
        rows.append(
            {"request_id": f"r{i:02d}", **timestamps, "status": status, "body": body}
        )
        fetched_at += intervals[i % len(intervals)]
    same_timestamp_row = rows[0] | {
        "request_id": "r00-twin",
        "body": json.dumps({"data": [record("twin")]}),
    }
    watermark_row = rows[0] | {
        "request_id": "edge",
        "fetched_at": watermark,
        "landed_at": watermark,
    }
    return [
        *rows,
        same_timestamp_row,
        watermark_row,
        rows[0],
        rows[4],
        rows[4],
        rows[22],
    ]


def _make_requests(responses: list[dict]) -> list[dict]:
    delays = [
        timedelta(0),
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(minutes=-1),
    ]
    matched_responses = [row for n, row in enumerate(responses) if n % 6 != 5]
    schedule = {
        row["request_id"]: row["fetched_at"] - delays[n % len(delays)]
        for n, row in enumerate(matched_responses)
    }
    schedule |= {
        "unanswered": at("2025-10-26 21:30"),
        "unanswered-too": at("2025-10-26 22:00"),
    }
    return [
        {
            "request_id": request_id,
            "scheduled_at": scheduled_at,
            "kind": ("listing", "watch")[n % 2],
            "url": URL,
        }
        for n, (request_id, scheduled_at) in enumerate(schedule.items())
    ]


def _make_staged_records(quotes: list[dict]) -> list[dict]:
    def stringify(row: dict) -> dict:
        return {
            name: None if row[name] is None else str(row[name])
            for name in schemas.QUOTE_COLUMNS
        }

    new_row = stringify(make_quote(at("2025-12-01 00:00:00.25"), "new", 1.0))
    rows = [
        *(stringify(row | {"priceusd": 9.0}) for row in quotes[-12:]),
        *(new_row | {"timestamp": text} for text in EDGE_CASE_TIMESTAMP_STRINGS),
        *(
            new_row | {"id": f"n{n % 9}", "rank": text, "supply": text}
            for n, text in enumerate(EDGE_CASE_NUMBER_STRINGS)
        ),
        *(new_row | {"priceusd": text} for text in EDGE_CASE_NUMBER_STRINGS),
        *(
            new_row | {name: text}
            for name in ("id", "symbol", "name", "explorer")
            for text in (None, "", "nan", "nan")
        ),
    ]
    return [
        row | {"record_id": 1000 - 3 * n if n % 2 else n - 500, "batch_id": n // 10}
        for n, row in enumerate(rows)
    ]


def _make_column_batches(quotes: list[dict]) -> list[dict]:
    def make_batch(*rows: dict, **overrides) -> dict:
        return {
            name: [row[name] for row in rows] for name in schemas.QUOTE_COLUMNS
        } | overrides

    a, b, c, d, e = (make_quote(at("2025-12-01"), asset, 1.0) for asset in "abcde")
    batches = [
        make_batch(a, a | {"priceusd": 2.0}, quotes[-1]),
        make_batch(
            a | {"priceusd": 3.0},
            b
            | {
                "priceusd": math.nan,
                "supply": math.inf,
                "explorer": "nan",
                "name": "NaN",
            },
        ),
        make_batch(c, d | {"name": None}, explorer=["only one"]),
        make_batch(d, quotes[-1] | {"symbol": "nan"}),
        make_batch(d, rank=None),
        make_batch(d, e, supply=[]),
        make_batch(e, supply=None, explorer=None),
        dict.fromkeys(schemas.QUOTE_COLUMNS),
    ]
    return [batch | {"call_id": call_id} for call_id, batch in enumerate(batches)]


def _make_lookups(rng: random.Random, quotes: list[dict]) -> list[dict]:
    sort_columns = ["timestamp", "priceusd", "volumeusd24hr", "vwap24hr"]

    def sample_time_bound() -> datetime | None:
        return rng.choice(
            [
                None,
                rng.choice(quotes)["timestamp"],
                START + timedelta(days=rng.uniform(-5, 45)),
            ]
        )

    return [
        {
            "lookup_id": lookup_id,
            "id": rng.choice([*ASSETS, *[SKEWED_ASSET] * 12, "ALPHA", "%", None]),
            "from_ts": sample_time_bound(),
            "to_ts": sample_time_bound(),
            "order_by": rng.choice(
                [
                    *sort_columns,
                    *(f"{name} desc" for name in sort_columns),
                    "",
                    "rank",
                    "PRICEUSD",
                    None,
                ]
            ),
            "nr_to_return": rng.choice([None, 0, -1, 1, 3, 10, 500]),
        }
        for lookup_id in range(120)
    ]

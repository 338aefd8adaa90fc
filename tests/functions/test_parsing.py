from __future__ import annotations

import math

from pyspark.sql import functions as F

from quotehouse.functions import parsing
from tests.support import at, make_df, rows_of

# Each case is (input text, expected strict integer, expected lenient integer, expected double).
NUMBER_CASES = [
    ("7", 7, 7, 7.0),
    (" +7 ", 7, 7, 7.0),
    ("1.9", None, 1, 1.9),
    ("-1.9", None, -1, -1.9),
    (".5", None, 0, 0.5),
    ("1.", None, 1, 1.0),
    ("1e3", None, None, 1000.0),
    ("-2147483648", -(2**31), -(2**31), -(2.0**31)),
    ("2147483647.9", None, 2**31 - 1, 2147483647.9),
    ("2147483648", None, None, 2.0**31),
    ("nan", None, None, math.nan),
    ("-NaN", None, None, math.nan),
    ("INF", None, None, math.inf),
    (" -infinity", None, None, -math.inf),
    *(
        (text, None, None, None)
        for text in ("", " ", "abc", "1,234.5", "1.5d", "0x1p3", "1 2", "7\n", "\t7")
    ),
    *(
        (text, None, None, None)
        for text in (".", "+", "1e", "e5", "1-2", "--1", "1.2.3", "1e2.5", "nano")
    ),
    (None, None, None, None),
]


def test_parses_numbers(any_session):
    expected_df = make_df(
        any_session, NUMBER_CASES, "text string, strict int, lenient int, number double"
    )
    parsed_df = expected_df.select(
        "text",
        parsing.parse_integer("text"),
        parsing.parse_whole_part("text"),
        parsing.parse_double("text"),
    )
    assert rows_of(parsed_df) == rows_of(expected_df)


def test_parses_timestamps(any_session):
    valid_cases = {
        "2025-11-09 22:00:28.002700": at("2025-11-09 22:00:28.002700"),
        " 2025-11-09 22:00:28 ": at("2025-11-09 22:00:28"),
        "2025-03-09 02:30:00.5": at("2025-03-09 02:30:00.500"),
    }
    invalid_cases = [
        "09-11-2025 22:00:28",
        "2025-02-30 00:00:00",
        "2025-11-09",
        "2025",
        "2025-11-09 22:00:28Z",
        "NaT",
        "",
    ]
    df = make_df(
        any_session, [(text,) for text in [*valid_cases, *invalid_cases]], "text string"
    )
    parsed_df = df.select("text", parsing.parse_timestamp(F.col("text")))
    assert dict(rows_of(parsed_df)) == valid_cases | dict.fromkeys(invalid_cases)

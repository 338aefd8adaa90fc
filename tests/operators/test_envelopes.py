"""Tests for parsing response bodies. The malformed bodies are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse.functions.json_values import STRING_MAP
from quotehouse.operators import envelopes
from tests.support import make_df, record, make_response, make_responses_df, rows_of

EXPECTED_OUTCOMES = {
    '{"data":[{"id":"a"},null]}': "ok",
    '{"data":[5,{"id":"a"},"{}",[]]}': "ok",
    '{"data":[]}': "empty",
    '{"data":null}': "empty",
    '{"data":{"id":"a"}}': "data_not_list",
    '{"data":"[]"}': "data_not_list",
    '{"Data":[]}': "no_data",
    '[{"data":[]}]': "no_data",
    "null": "no_data",
    '{"data":[{"id":"a"}': "not_json",
    '{"data":[{"id":"a"}]}}': "not_json",
    '{"data":[]},{"data":[]}': "not_json",
    '{"data":[{"id":1.5.5}]}': "not_json",
    '{"data":[{"id":"\\q"}]}': "not_json",
    '{"data":[{"id":NaN}]}': "not_json",
    "<html>": "not_json",
    "": "not_json",
    None: "no_body",
}


@pytest.mark.parametrize(
    ("schema", "marked"),
    [
        (STRING_MAP, False),
        (STRING_MAP, True),
        (StructType(), False),
        (StructType().add("id", "string"), False),
    ],
    ids=["text", "marked", "counted", "declared"],
)
def test_parse_outcomes(any_session, schema, marked):
    bodies_df = make_df(
        any_session,
        [(body, body) for body in EXPECTED_OUTCOMES],
        "sent string, body string",
    )
    parsed_df = envelopes.parse_envelopes(
        bodies_df, schema, on_error="tag", marked=marked
    )
    assert dict(rows_of(parsed_df.select("sent", "outcome"))) == EXPECTED_OUTCOMES


def test_malformed_body_raises_by_default(spark):
    with pytest.raises(Exception, match="not_json"):
        envelopes.parse_envelopes(make_df(spark, [("<html>",)], "body string")).count()


def test_supports_custom_record_path(spark):
    bodies_df = make_df(spark, [('{"data":1,"rows":[{"a":2}]}',)], "body string")
    parsed_df = envelopes.parse_envelopes(bodies_df, record_path="rows")
    assert envelopes.explode_records(parsed_df).select("pos", "record").collect() == [
        (0, {"a": "2"})
    ]


def test_non_object_elements_keep_position_and_do_not_affect_valid_records(spark):
    body = '{"data":[5,{"id":"a","rank":1e3},%s,null,{"id":"b"}]}' % json.dumps(
        '{"id":"quoted"}'
    )
    records_df = envelopes.extract_feed_records(
        make_responses_df(spark, [make_response("r", "2025-01-01", body)])
    )
    fields_df = envelopes.extract_fields(records_df, ["id", "rank"], "tag")
    assert rows_of(fields_df.select("pos", "id", "rank", "_error")) == [
        (0, None, None, "not_object"),
        (1, "a", "1e3", None),
        (2, None, None, "not_object"),
        (3, None, None, "not_object"),
        (4, "b", None, None),
    ]


def test_keys_match_case_insensitively_unless_ambiguous(spark):
    body = '{"data":[{"ID":"upper"},{"id":"first","id":"last"},{"id":"clash","x":1,"X":2}]}'
    records_df = envelopes.extract_records_with_id(
        make_responses_df(spark, [make_response("r", "2025-01-01", body)])
    )
    assert rows_of(records_df.select("id")) == [("last",), ("upper",)]


def test_long_strings_and_large_pages_are_not_truncated(spark):
    long_text = 'a "long" \\ note, 1.5 ' * 20_000
    page = [
        record(str(i), rank=1.5, explorer=long_text if i == 1999 else "")
        for i in range(2000)
    ]
    responses_df = make_responses_df(spark, [make_response("r", "2025-01-01", page)])
    for marked, marker_length in ((False, 0), (True, 1)):
        records_df = envelopes.extract_records_with_id(
            responses_df, ["explorer"], marked
        )
        assert records_df.agg(F.count("*"), F.max(F.length("explorer"))).first() == (
            2000,
            len(long_text) + marker_length,
        )

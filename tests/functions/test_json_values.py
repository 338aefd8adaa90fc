"""Property-based tests comparing the JSON expressions with Python's parser on random documents."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotehouse.functions import json_values
from tests.support import make_df, rows_of

JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
}
TEXTS = st.text("aA1.e-'\"\\:,{}[] \nü", max_size=6) | st.sampled_from(
    ["true", "1.5", '":1.5,', "{}"]
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=8,
)
JSON_DOCUMENTS = st.lists(
    st.dictionaries(TEXTS, JSON_VALUES, max_size=5), min_size=30, max_size=30
)
LARGE_EXAMPLE_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_documents_df(spark, documents):
    json_strings = [
        json.dumps(document, indent=index % 2 or None)
        for index, document in enumerate(documents)
    ]
    return make_df(spark, enumerate(json_strings), "number int, text string")


def flatten_document(document: dict, prefix: str = "") -> dict:
    flattened = {}
    for key, value in document.items():
        flattened |= (
            flatten_document(value, f"{prefix}{key}.")
            if isinstance(value, dict)
            else {prefix + key: value}
        )
    return flattened


@LARGE_EXAMPLE_SETTINGS
@given(documents=JSON_DOCUMENTS)
def test_leaves_preserve_path_type_and_value(spark, documents):
    leaves = json_values.leaves(
        json_values.members(json_values.add_type_markers(F.col("text")))
    )
    leaves_df = make_documents_df(spark, documents).select("number", F.inline(leaves))
    result_df = leaves_df.select(
        "number",
        "key",
        json_values.value_type(F.col("value")),
        json_values.value_text(F.col("value")),
    )
    actual = {
        (index, path): (
            json_type,
            text if json_type in ("string", "null") else json.loads(text),
        )
        for index, path, json_type, text in rows_of(result_df)
    }
    assert actual == {
        (index, path): (JSON_TYPE_NAMES[type(value)], value)
        for index, document in enumerate(documents)
        for path, value in flatten_document(document).items()
    }


@LARGE_EXAMPLE_SETTINGS
@given(documents=JSON_DOCUMENTS)
def test_quote_decimals_leaves_other_values_unchanged(spark, documents):
    quoted_df = make_documents_df(spark, documents).select(
        "number", "text", json_values.quote_decimals(F.col("text"))
    )
    for _, original, quoted in rows_of(quoted_df):
        assert json.loads(quoted, parse_float=str) == json.loads(
            original, parse_float=str
        )


def test_numbers_preserve_original_formatting(spark):
    df = make_df(
        spark, [('{"a": 1e3, "b" : 12345678.50, "c": 7, "d": "1e3"}',)], "text string"
    )
    fields = json_values.parse_strict_json(
        json_values.quote_decimals(F.col("text")), json_values.STRING_MAP
    )
    assert df.select(fields).first()[0] == {
        "a": "1e3",
        "b": "12345678.50",
        "c": "7",
        "d": "1e3",
    }

"""Parse and inspect JSON with an unknown schema, using only JVM-native expressions.

``from_json`` can parse any object as a ``map<string,string>``, but it then returns the same string
for ``1e3``, ``1000.0`` and ``"1000.0"``. The variant type distinguishes them, but rejects duplicate
keys and loses key order. Documents are therefore preprocessed with *type markers*: every string
value is prefixed with an apostrophe, and every number is quoted and suffixed with one. Each value
returned by ``from_json`` then keeps its original representation, and its first character identifies
its JSON type. The functions below operate on these marked values; JSON null maps to SQL null. When
types don't matter, :func:`quote_decimals` preserves number formatting at a fraction of the cost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

STRING_MAP = MapType(StringType(), StringType())

_TYPE_MARKER = "'"
_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UP_TO_NEXT_VALUE = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"(?=\s*+:))*+)'
_PLAIN_VALUE = rf'{_UP_TO_NEXT_VALUE}(?:"({_STRING_CONTENT})"|({_NUMBER})(?!\s*+:))'
_MARKED_VALUE = rf'{_UP_TO_NEXT_VALUE}(?:("){_TYPE_MARKER}({_STRING_CONTENT}")|"({_NUMBER}){_TYPE_MARKER}")'
# In JSON, a quote after a letter or digit always closes a string, so this only matches at object keys.
_DECIMAL_MEMBER = rf'"(?<=\w")\s*+:\s*+(?=-?\d++[.eE])({_NUMBER})'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TYPE_BY_FIRST_CHARACTER = {
    _TYPE_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def add_type_markers(json_text: Column) -> Column:
    """Add type markers to a JSON document. Malformed JSON remains unparseable."""
    return F.regexp_replace(json_text, _PLAIN_VALUE, f'$1"$3{_TYPE_MARKER}$2"')


def quote_decimals(json_text: Column) -> Column:
    """Quote the decimal values of object members so that ``from_json`` returns them verbatim."""
    return F.regexp_replace(json_text, _DECIMAL_MEMBER, '":"$1"')


def parse_strict_json(text: Column, data_type: DataType) -> Column:
    """Apply ``from_json`` with non-standard extensions disabled; return null if parsing fails."""
    return F.from_json(text, data_type, _STRICT_JSON_OPTIONS)


def serialize_object(fields: Column) -> Column:
    """Serialize a string map parsed without type markers back to JSON. Numbers and booleans are quoted.

    Key order, duplicate keys and the structure of nested objects and arrays are preserved.
    """

    def serialize_entry(entry: Column) -> Column:
        value = entry["value"]
        is_nested = (value.startswith("{") | value.startswith("[")) & (
            F.get_json_object(value, "$") == value
        )
        return F.concat(
            _to_json_string(entry["key"]),
            F.lit(":"),
            F.when(is_nested, value).otherwise(_to_json_string(value)),
        )

    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(F.map_entries(fields), serialize_entry), ","),
        F.lit("}"),
    )


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object, or false if it is null."""
    return F.coalesce(value.startswith("{"), F.lit(False))


def value_type(value: Column) -> Column:
    """Return the original JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_expr = F.when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(value.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def value_text(value: Column) -> Column:
    """Return a string's content, a number's original text, or the unmarked JSON of any other value."""
    return (
        F.when(value.startswith(_TYPE_MARKER), F.substr(value, F.lit(2)))
        .when(value.endswith(_TYPE_MARKER), F.substring_index(value, _TYPE_MARKER, 1))
        .otherwise(F.regexp_replace(value, _MARKED_VALUE, "$1$2$3$4"))
    )


def strip_type_markers(value: Column) -> Column:
    """Convert a marked value of any type back to plain JSON."""
    return F.when(
        value.startswith(_TYPE_MARKER), _to_json_string(value_text(value))
    ).otherwise(value_text(value))


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.when(
        value.startswith("["), parse_strict_json(value, ArrayType(StringType()))
    )


def members(value: Column) -> Column:
    """Return the :func:`entries` of a JSON object, or null for any other type."""
    return entries(F.when(value.startswith("{"), parse_strict_json(value, STRING_MAP)))


def entries(fields: Column) -> Column:
    """Convert a parsed JSON map to an array of ``(key, value)``, keeping the last value of duplicate keys."""
    return _deduplicate_keys(F.map_entries(fields))


def leaves(root_entries: Column) -> Column:
    """Flatten nested objects into an array of ``(key, value)`` leaf entries. Arrays are not expanded.

    Nested keys are joined with dots, and duplicate paths keep their last value. Each iteration
    flattens one level, using the number of opening braces as an upper bound on the nesting depth.
    """

    def expand_entry(entry: Column) -> Column:
        children = F.transform(
            members(entry["value"]),
            lambda child: child.withField(
                "key", F.concat(entry["key"], F.lit("."), child["key"])
            ),
        )
        return F.coalesce(children, F.array(entry))

    def flatten_one_level(acc: Column, _: Column) -> Column:
        has_nested = F.exists(acc, lambda entry: is_object(entry["value"]))
        return F.when(has_nested, F.flatten(F.transform(acc, expand_entry))).otherwise(
            acc
        )

    def flatten_all_levels(pairs: Column) -> Column:
        nested_json = F.array_join(F.filter(pairs["value"], is_object), "")
        brace_count = F.octet_length(nested_json) - F.octet_length(
            F.replace(nested_json, F.lit("{"))
        )
        return _apply(
            lambda max_depth: F.when(max_depth == 0, pairs).otherwise(
                _deduplicate_keys(
                    F.aggregate(
                        F.array_repeat(F.lit(0), max_depth), pairs, flatten_one_level
                    )
                )
            ),
            brace_count,
        )

    return _apply(flatten_all_levels, root_entries)


def _to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, and SQL null as JSON ``null``."""
    return _apply(
        lambda array_json: F.substr(array_json, F.lit(2), F.length(array_json) - 2),
        F.to_json(F.array(text)),
    )


def _deduplicate_keys(pairs: Column) -> Column:
    def keep_last_per_key(items: Column) -> Column:
        keys, count = items["key"], F.size(items)
        deduped = F.filter(
            items,
            lambda entry, index: ~F.array_contains(
                F.slice(keys, index + 2, count), entry["key"]
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) == count, items).otherwise(deduped)

    return _apply(keep_last_per_key, pairs)


def _apply(function: Callable[[Column], Column], argument: Column) -> Column:
    """Return ``function(argument)``, evaluating the argument only once however often it is referenced."""
    return F.transform(F.array(argument), function)[0]

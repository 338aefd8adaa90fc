"""Shared fragments of the DuckDB reference queries that the tests compare the jobs against.

The SQL favours clarity over scalability. Constants ending in ``_CTE`` hold one or more
common table expressions, to be placed after ``WITH``.
"""

from __future__ import annotations

from quotehouse.schemas import FEED_FIELDS, MEASURES, QUOTE_COLUMNS

QUOTE_SELECT_LIST = ", ".join(QUOTE_COLUMNS)


def is_finite_positive(expr: str) -> str:
    return f"(isfinite({expr}) AND {expr} > 0)"


def as_double(expr: str) -> str:
    pattern = r"(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN CAST(trim({expr}, ' ') AS DOUBLE) END"


def as_integer(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN TRY_CAST(trim({expr}, ' ') AS INTEGER) END"


def as_truncated_integer(expr: str) -> str:
    integer_part = f"split_part(trim({expr}, ' '), '.', 1)"
    return (
        rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+) *')"
        f" THEN CASE WHEN {integer_part} IN ('', '+', '-') THEN 0 ELSE TRY_CAST({integer_part} AS INTEGER) END END"
    )


def as_timestamp(expr: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}, ' ') AS TIMESTAMP) END"


def local_day(timestamp: str, time_zone: str = "Europe/Helsinki") -> str:
    return f"CAST(timezone('{time_zone}', timezone('UTC', {timestamp})) AS DATE)"


def tier(rank: str) -> str:
    return (
        f"CASE WHEN {rank} <= 10 THEN 'top10' WHEN {rank} <= 100 THEN 'top100'"
        f" WHEN {rank} <= 1000 THEN 'top1000' ELSE 'rest' END"
    )


def daily_last_value_sql(measure: str, output_col: str) -> str:
    return f"""
    SELECT id, CAST(timestamp AS DATE) AS day, {measure} AS {output_col} FROM asset_quotes WHERE {is_finite_positive(measure)}
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY timestamp DESC, {measure} DESC) = 1"""


_TYPED_MEASURES = ", ".join(f"{as_double(name)} AS {name}" for name in MEASURES)
_RAW_FIELD_EXPRS = ", ".join(
    f"last(value ->> '$' ORDER BY member) FILTER (lower(key) = '{name}') AS {name}"
    for name in FEED_FIELDS
)
_FIRST_NULL_COLUMN_CASES = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'"
    for name in ("timestamp", "id", "rank", "symbol", "name")
)

BODIES_CTE = """
bodies AS (
    SELECT *, CASE WHEN body IS NULL THEN 'no_body'
                   WHEN document IS NULL THEN 'not_json'
                   WHEN json_type(document, '$.data') IS NULL THEN 'no_data'
                   WHEN json_type(document, '$.data') = 'NULL' THEN 'empty'
                   WHEN json_type(document, '$.data') <> 'ARRAY' THEN 'data_not_list'
                   WHEN json_array_length(document, '$.data') = 0 THEN 'empty'
                   ELSE 'ok' END AS outcome
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document FROM api_responses)
)"""

RECORDS_CTE = f"""{BODIES_CTE},
records AS (
    SELECT request_id, fetched_at,
           CAST(unnest(range(CAST(json_array_length(document, '$.data') AS BIGINT))) AS INTEGER) AS pos,
           unnest(json_extract(document, '$.data[*]')) AS record
    FROM bodies WHERE outcome = 'ok'
),
members AS (
    SELECT request_id, fetched_at, pos, entry.id AS member, entry.key, entry.value, entry.type
    FROM (SELECT * FROM records WHERE json_type(record) = 'OBJECT'), json_each(record) AS entry
    QUALIFY row_number() OVER (PARTITION BY request_id, pos, entry.key ORDER BY entry.id DESC) = 1
)"""

RECORD_TEXTS_CTE = f"""{RECORDS_CTE},
record_texts AS (
    SELECT * EXCLUDE (record, clashes),
           CASE WHEN json_type(record) <> 'OBJECT' THEN 'not_object' WHEN clashes THEN 'key_clash' END AS flaw
    FROM records LEFT JOIN (
        SELECT request_id, pos, count(DISTINCT lower(key)) < count(*) AS clashes, {_RAW_FIELD_EXPRS},
               any_value(value) FILTER (lower(key) = 'tokens') AS tokens
        FROM members GROUP BY ALL
    ) USING (request_id, pos)
),
identified AS (SELECT * FROM record_texts WHERE flaw IS NULL AND id IS NOT NULL)"""

TYPED_RECORDS_CTE = f"""{RECORD_TEXTS_CTE},
typed_records AS (
    SELECT *, coalesce(flaw, CASE {_FIRST_NULL_COLUMN_CASES} END) AS reason
    FROM (
        SELECT request_id, pos, flaw, fetched_at AS timestamp, id, {as_truncated_integer("rank")} AS rank, symbol, name,
               {_TYPED_MEASURES}, explorer
        FROM record_texts
    )
),
accepted AS (SELECT * FROM typed_records WHERE reason IS NULL)"""

TYPED_STAGED_CTE = f"""
typed_staged AS (
    SELECT *, CASE {_FIRST_NULL_COLUMN_CASES} END AS lacks
    FROM (
        SELECT record_id, batch_id, {as_timestamp("timestamp")} AS timestamp, id, {as_truncated_integer("rank")} AS rank,
               symbol, name, {_TYPED_MEASURES}, explorer
        FROM staged_records
    )
)"""


def nan_to_null_sql(names: tuple[str, ...] = QUOTE_COLUMNS) -> str:
    """Build a select list of quote columns that replaces NaN and the string ``nan`` with null."""
    return ", ".join(
        f"CASE WHEN CAST({name} AS VARCHAR) NOT IN ('nan', '-nan') THEN {name} END AS {name}"
        for name in names
    )


CALL_ROWS_CTE = f"""
call_rows AS (
    SELECT call_id, CAST(place AS INTEGER) AS pos, {", ".join(f"{name}[place + 1] AS {name}" for name in QUOTE_COLUMNS)}
    FROM (
        SELECT *, unnest(range(coalesce(least({", ".join(f"len({name})" for name in QUOTE_COLUMNS)}), 0))) AS place
        FROM column_batches
    )
)"""

PRICES_CTE = f"""
prices AS (SELECT id, timestamp, max(priceusd) AS priceusd FROM asset_quotes WHERE {is_finite_positive("priceusd")} GROUP BY ALL)"""

CLOSES_CTE = f"closes AS ({daily_last_value_sql('priceusd', 'close')})"

CAPS_CTE = f"caps AS ({daily_last_value_sql('marketcapusd', 'cap')})"

RETURNS_CTE = f"""{CLOSES_CTE},
changes AS (
    SELECT today.id, today.day, today.close, today.close / before.close AS growth
    FROM closes AS today JOIN closes AS before ON before.id = today.id AND before.day = today.day - 1
),
returns AS (SELECT id, day, growth, ln(growth) AS log_return FROM changes WHERE ln(growth) BETWEEN -1 AND 1)"""

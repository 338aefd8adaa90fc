"""DuckDB reference SQL for the expected results of the loads."""

from quotehouse.plans.shared_sql import (
    CALL_ROWS_CTE,
    QUOTE_SELECT_LIST,
    RECORD_TEXTS_CTE,
    RECORDS_CTE,
    TYPED_RECORDS_CTE,
    TYPED_STAGED_CTE,
    as_double,
    as_integer,
    as_timestamp,
    as_truncated_integer,
    nan_to_null_sql,
)
from quotehouse.schemas import MEASURES, STORED_QUOTE

DAILY_SNAPSHOT_LOAD = f"""
WITH {TYPED_RECORDS_CTE}
SELECT index, {QUOTE_SELECT_LIST}
FROM (
    SELECT *, row_number() OVER (ORDER BY timestamp, request_id, pos)
              + (SELECT coalesce(max(index), 0) FROM asset_quotes) AS index
    FROM typed_records
)
WHERE reason IS NULL
"""

SNAPSHOT_LOAD_STRICT = f"""
WITH {RECORD_TEXTS_CTE},
refused AS (
    SELECT request_id FROM record_texts
    WHERE flaw IS NOT NULL OR id IS NULL OR symbol IS NULL OR name IS NULL OR {as_integer("rank")} IS NULL
       OR {" OR ".join(f"({name} IS NOT NULL AND {as_double(name)} IS NULL)" for name in MEASURES)}
)
SELECT request_id, CAST(pos AS BIGINT) AS index, fetched_at AS timestamp, id, {as_integer("rank")} AS rank,
       symbol, name, {", ".join(f"{as_double(name)} AS {name}" for name in MEASURES)}, explorer
FROM record_texts ANTI JOIN refused USING (request_id)
"""

# Excludes ``index``, which the database assigns in nondeterministic order.
DATABASE_ROWS = f"""
WITH {TYPED_RECORDS_CTE}
SELECT timestamp, id, rank, symbol, name,
       {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in MEASURES)}, explorer
FROM accepted
"""

QUARANTINE_REJECTED_RECORDS = f"""
WITH {TYPED_RECORDS_CTE}
SELECT request_id, pos, timestamp AS fetched_at, reason, CASE WHEN flaw IS NULL THEN id END AS id
FROM typed_records WHERE reason IS NOT NULL
"""

RECORD_LEAVES_CTE = f"""{RECORDS_CTE},
nodes AS (
    SELECT request_id, fetched_at, pos, key AS path, value, type, [member] AS place FROM members
    UNION ALL
    SELECT request_id, fetched_at, pos, nodes.path || '.' || child.key, child.value, child.type,
           list_append(place, child.id)
    FROM (SELECT * FROM nodes WHERE type = 'OBJECT') AS nodes, json_each(nodes.value) AS child
),
leaves AS (
    SELECT * FROM nodes WHERE type <> 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_id, pos, path ORDER BY place DESC) = 1
)"""

TRANSFORM_TO_HANDOFF = f"""
WITH RECURSIVE {RECORD_LEAVES_CTE},
named AS (
    SELECT request_id, pos, lower(path) AS field, value ->> '$' AS text FROM leaves
    WHERE NOT starts_with(lower(path), 'tokens.')
)
SELECT request_id, pos, strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f') AS timestamp,
       any_value(text) FILTER (field = 'id') AS id,
       any_value(text) FILTER (field = 'symbol') AS symbol,
       any_value(text) FILTER (field = 'name') AS name,
       array_to_string(list_sort(list_distinct(list_append(list(field), 'timestamp'))), ',') AS fields
FROM records LEFT JOIN named USING (request_id, pos)
WHERE json_type(record) = 'OBJECT'
GROUP BY request_id, pos, fetched_at
HAVING count(DISTINCT field) = count(field)
"""

LOAD_STAGED_RECORDS = f"WITH {TYPED_STAGED_CTE} SELECT record_id, {QUOTE_SELECT_LIST} FROM typed_staged WHERE lacks IS NULL"

MIXED_LOADERS_ONE_TABLE = f"""
WITH {TYPED_STAGED_CTE},
stored AS (
    SELECT index, timestamp, id, rank, symbol, name FROM asset_quotes
    UNION ALL SELECT index, timestamp, id, rank, symbol, name FROM ({SNAPSHOT_LOAD_STRICT})
)
FROM stored
UNION ALL (
    SELECT row_number() OVER (ORDER BY record_id) + (SELECT coalesce(max(index), 0) FROM stored) AS place,
           timestamp, id, rank, symbol, name
    FROM typed_staged QUALIFY lacks IS NULL
)
"""

WIDEN_TABLE_FOR_NEW_FIELDS = f"""
WITH RECURSIVE {RECORD_LEAVES_CTE},
named AS (
    SELECT request_id, fetched_at, pos, lower(path) AS field, value ->> '$' AS text FROM leaves
    WHERE NOT starts_with(lower(path), 'tokens.')
),
appended AS (
    SELECT request_id, pos FROM named GROUP BY ALL
    HAVING count(DISTINCT field) = count(field) AND count(text) FILTER (field IN ('id', 'symbol', 'name')) = 3
       AND count({as_truncated_integer("text")}) FILTER (field = 'rank') = 1
)
SELECT field AS column_name, count(text) AS filled_rows,
       (SELECT count(*) FROM asset_quotes) + (SELECT count(*) FROM appended) - count(text) AS null_rows,
       min(fetched_at) FILTER (text IS NOT NULL) AS first_filled,
       max(fetched_at) FILTER (text IS NOT NULL) AS last_filled
FROM named JOIN appended USING (request_id, pos) WHERE field NOT IN {tuple(STORED_QUOTE.names)} GROUP BY field
"""

INSERT_COLUMN_BATCHES = f"""
WITH {CALL_ROWS_CTE},
cleaned AS (SELECT call_id, pos, {nan_to_null_sql()} FROM call_rows),
refused AS (
    SELECT call_id FROM cleaned
    WHERE timestamp IS NULL OR id IS NULL OR rank IS NULL OR symbol IS NULL OR name IS NULL
)
SELECT * FROM cleaned ANTI JOIN refused USING (call_id) ANTI JOIN asset_quotes USING (timestamp, id)
QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY call_id, pos) = 1
"""

INSERT_SKIP_CONFLICTS = f"""
WITH keyed AS (SELECT record_id, {as_timestamp("timestamp")} AS timestamp, nullif(id, 'nan') AS id FROM staged_records)
SELECT *, CASE WHEN timestamp IS NULL OR id IS NULL THEN 'inserted'
               WHEN EXISTS (FROM asset_quotes AS q WHERE q.timestamp = keyed.timestamp AND q.id = keyed.id)
                   THEN 'stored_wins'
               WHEN record_id > min(record_id) OVER (PARTITION BY timestamp, id) THEN 'earlier_wins'
               ELSE 'inserted' END AS outcome
FROM keyed
"""

CREATE_AND_MIGRATE_TABLE = """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS row_count, count(DISTINCT timestamp) AS snapshots,
       count(DISTINCT id) AS assets, min(index) AS min_index, max(index) AS max_index
FROM asset_quotes GROUP BY ALL
"""

NAMED_TABLE_LOAD_AND_QUERY = f"""
WITH {TYPED_RECORDS_CTE},
stored AS (
    SELECT after_load, id, rank, timestamp FROM asset_quotes, (VALUES (1), (2)) AS loads(after_load)
    UNION ALL SELECT 2, id, rank, timestamp FROM accepted
)
SELECT after_load, id, count(*) AS row_count, min(rank) AS best_rank,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM stored GROUP BY after_load, id
"""

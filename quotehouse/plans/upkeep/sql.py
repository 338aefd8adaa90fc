"""DuckDB reference queries for the expected output of the maintenance jobs."""

from quotehouse.plans.shared_sql import (
    QUOTE_SELECT_LIST,
    TYPED_RECORDS_CTE,
    TYPED_STAGED_CTE,
    nan_to_null_sql,
)
from quotehouse.schemas import MEASURES

SCRUB_NAN_HISTORY = f"""
SELECT index, timestamp, id, rank, symbol, name, {nan_to_null_sql((*MEASURES, "explorer"))}, values_nulled
FROM (
    SELECT *, CAST(list_count(list_filter([{", ".join(MEASURES)}], lambda value: isnan(value)))
                   + CAST(explorer IS NOT DISTINCT FROM 'nan' AS INTEGER) AS INTEGER) AS values_nulled
    FROM asset_quotes
)
WHERE values_nulled > 0
"""

RENUMBER_SERIAL_INDEX = """
SELECT row_number() OVER (ORDER BY timestamp, rank, id, index) AS new_index, index AS old_index, timestamp, rank, id
FROM asset_quotes
"""

DEDUPE_REPLAYED_LOADS = f"""
SELECT *, count(*) OVER (PARTITION BY timestamp, id) AS copies FROM asset_quotes
QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY index, {QUOTE_SELECT_LIST}) = 1
"""

THIN_OLD_HISTORY = """
SELECT index, timestamp, id, priceusd FROM asset_quotes
QUALIFY CAST(timestamp AS DATE) >= CAST(max(timestamp) OVER () AS DATE) - 29
     OR row_number() OVER (
            PARTITION BY id, CAST(timestamp AS DATE) ORDER BY timestamp DESC, index, priceusd DESC NULLS LAST
        ) = 1
"""

RELOAD_SNAPSHOTS = f"""
WITH {TYPED_RECORDS_CTE},
every_row AS (
    SELECT timestamp, true AS stored, timestamp IN (SELECT timestamp FROM accepted) AS removed FROM asset_quotes
    UNION ALL
    SELECT timestamp, false, false FROM accepted
)
SELECT CAST(timestamp AS DATE) AS day, count(*) FILTER (stored) AS rows_before,
       count(*) FILTER (removed) AS rows_removed, count(*) FILTER (NOT stored) AS rows_added,
       count(*) FILTER (NOT removed) AS rows_after
FROM every_row GROUP BY ALL
"""

UPSERT_CORRECTED_QUOTES = f"""
WITH {TYPED_STAGED_CTE}
SELECT {QUOTE_SELECT_LIST},
       (SELECT count(*) FROM asset_quotes AS q WHERE q.timestamp = s.timestamp AND q.id = s.id) AS rows_replaced
FROM typed_staged AS s WHERE lacks IS NULL
QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY record_id DESC) = 1
"""

NAMED_TABLE_CORRECTIONS = f"""
WITH {TYPED_RECORDS_CTE}, {TYPED_STAGED_CTE},
newest AS (
    SELECT 0 AS index, {QUOTE_SELECT_LIST} FROM typed_staged WHERE lacks IS NULL
    QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY record_id DESC) = 1
),
upserted AS (SELECT index, {QUOTE_SELECT_LIST} FROM asset_quotes ANTI JOIN newest USING (timestamp, id) UNION ALL FROM newest),
reloaded AS (
    SELECT * FROM upserted WHERE timestamp NOT IN (SELECT timestamp FROM accepted)
    UNION ALL SELECT pos, {QUOTE_SELECT_LIST} FROM accepted
),
steps AS (
    SELECT 'upsert' AS step, * FROM upserted
    UNION ALL SELECT 'reload', * FROM reloaded
    UNION ALL SELECT 'dedupe', * FROM reloaded
    QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY index, {QUOTE_SELECT_LIST}) = 1
)
SELECT step, CAST(timestamp AS DATE) AS day, count(*) AS row_count, count(priceusd) AS priced_rows,
       CAST(sum(rank) AS BIGINT) AS rank_sum, max(timestamp) AS last_at
FROM steps GROUP BY ALL
"""

SORTED_HISTORY_EXPORT = """
SELECT row_number() OVER (ORDER BY id, timestamp DESC, priceusd DESC NULLS FIRST, index, name, explorer) AS position,
       id, strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') AS stamp_text, timestamp, priceusd, index, name, explorer
FROM asset_quotes
"""

ASSET_IDENTITY_HISTORY = """
WITH states AS (
    SELECT id, timestamp, symbol, name, CASE WHEN explorer NOT IN ('', 'nan', 'NaN') THEN explorer END AS link
    FROM asset_quotes
    QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY symbol, name, link) = 1
),
changes AS (
    SELECT * FROM states WINDOW in_time AS (PARTITION BY id ORDER BY timestamp)
    QUALIFY symbol IS DISTINCT FROM lag(symbol) OVER in_time OR name IS DISTINCT FROM lag(name) OVER in_time
         OR link IS DISTINCT FROM lag(link) OVER in_time
)
SELECT id, CAST(row_number() OVER in_time AS INTEGER) AS version, symbol, name, link AS explorer,
       timestamp AS valid_from, lead(timestamp) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY id ORDER BY timestamp)
"""

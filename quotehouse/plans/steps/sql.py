"""DuckDB reference queries for the expected output of each individual step."""

from quotehouse.plans.feed.sql import missing_days_sql
from quotehouse.plans.shared_sql import (
    BODIES_CTE,
    CALL_ROWS_CTE,
    QUOTE_SELECT_LIST,
    RECORDS_CTE,
    TYPED_RECORDS_CTE,
    TYPED_STAGED_CTE,
    nan_to_null_sql,
)
from quotehouse.schemas import FEED_FIELDS

PARSE_ENVELOPES = f"""
WITH {BODIES_CTE}
SELECT request_id, api_responses.landed_at, outcome,
       CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN CAST(json_array_length(document, '$.data') AS INTEGER) END
           AS records
FROM api_responses JOIN bodies USING (request_id)
"""

EXPLODE_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT request_id, pos, CASE WHEN json_type(record) = 'OBJECT' THEN array_to_string(json_keys(record), ',') END AS keys
FROM records
"""

WITH_BATCH_INDEX = f"WITH {RECORDS_CTE} SELECT request_id, fetched_at, CAST(pos AS BIGINT) AS index FROM records"

WITH_SERIAL_INDEX = f"""
WITH {RECORDS_CTE}
SELECT request_id, fetched_at, pos,
       row_number() OVER (ORDER BY fetched_at, request_id, pos)
       + (SELECT coalesce(max(index), 0) FROM asset_quotes) AS index
FROM records
"""

INGEST_SNAPSHOTS = f"""
WITH {TYPED_RECORDS_CTE}
SELECT request_id, CAST(pos AS BIGINT) AS index, timestamp,
       {", ".join(f"CASE WHEN reason IS NULL THEN {name} END AS {name}" for name in FEED_FIELDS)}, reason
FROM typed_records
"""

INGEST_INCREMENTAL = f"""
WITH {TYPED_RECORDS_CTE}
SELECT row_number() OVER (ORDER BY timestamp, request_id, pos) AS index, {QUOTE_SELECT_LIST}
FROM (FROM accepted QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY request_id, pos) = 1)
"""

COLUMNS_TO_ROWS = f"WITH {CALL_ROWS_CTE} FROM call_rows"

CAST_COLUMNS = f"WITH {TYPED_STAGED_CTE} SELECT * EXCLUDE (lacks) FROM typed_staged"

ENFORCE_CONTRACT = (
    f"WITH {TYPED_STAGED_CTE} SELECT * EXCLUDE (batch_id) FROM typed_staged"
)

NAN_TO_NULL = f"SELECT index, {nan_to_null_sql()} FROM asset_quotes"

TIMESTAMP_TO_TEXT = "SELECT index, id, strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f') AS timestamp FROM asset_quotes"

RUN_QUERY = """
SELECT kind, status, count(DISTINCT request_id) AS responses, min(fetched_at) AS first_at
FROM fetch_requests JOIN api_responses USING (request_id) WHERE status IS NULL OR status <> 200 GROUP BY ALL
"""

FILTER_ROWS = "FROM asset_quotes WHERE maxsupply > 0 AND supply > maxsupply / 2"

SORT_ROWS = "SELECT priceusd, timestamp, id, index FROM asset_quotes ORDER BY priceusd DESC NULLS FIRST, 2, 3, 4"

LIMIT_ROWS = "SELECT timestamp, rank, id, index FROM asset_quotes ORDER BY timestamp DESC, rank, id, index LIMIT 100"

APPEND_TABLE = COLUMNS_TO_ROWS

INSERT_IGNORE = f"""
WITH {CALL_ROWS_CTE}
FROM (SELECT call_id, pos, {nan_to_null_sql()} FROM call_rows)
QUALIFY timestamp IS NULL OR id IS NULL OR row_number() OVER (PARTITION BY timestamp, id ORDER BY call_id, pos) = 1
"""

APPEND_JDBC = "FROM fetch_requests"

MISSING_DAYS = missing_days_sql("UTC")

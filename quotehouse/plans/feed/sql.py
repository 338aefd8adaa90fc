"""DuckDB reference SQL for the expected results of the feed reports."""

from quotehouse.plans.loading.sql import RECORD_LEAVES_CTE
from quotehouse.plans.shared_sql import (
    BODIES_CTE,
    RECORD_TEXTS_CTE,
    RECORDS_CTE,
    TYPED_RECORDS_CTE,
    as_double,
    local_day,
    is_finite_positive,
)
from quotehouse.schemas import QUOTE_COLUMNS


def kind(json_type: str) -> str:
    return (
        f"CASE WHEN {json_type} = 'VARCHAR' THEN 'string' WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        f" THEN 'number' ELSE lower({json_type}) END"
    )


def missing_days_sql(timezone: str) -> str:
    return f"""
    WITH seen AS (SELECT DISTINCT {local_day("timestamp", timezone)} AS missing_day FROM asset_quotes),
    span AS (SELECT DATE '2025-07-28' AS first_day, max(missing_day) - first_day + 1 AS days FROM seen),
    calendar AS (SELECT first_day + CAST(unnest(range(days)) AS INTEGER) AS missing_day FROM span)
    SELECT missing_day, timezone('UTC', timezone('{timezone}', CAST(missing_day AS TIMESTAMP))) AS due_at
    FROM calendar ANTI JOIN seen USING (missing_day)
    """


MISSING_SNAPSHOT_DAYS = missing_days_sql("Europe/Helsinki")

CLASSIFY_RESPONSE_BODIES = f"""
WITH {BODIES_CTE}
SELECT request_id, status, outcome,
       CAST(CASE outcome WHEN 'ok' THEN json_array_length(document, '$.data') WHEN 'empty' THEN 0 END AS INTEGER)
           AS record_count
FROM bodies
"""

PENDING_REQUESTS = f"""
WITH {BODIES_CTE}
SELECT request_id, {local_day("scheduled_at")} AS run_day, kind, url,
       CASE WHEN outcome IS NULL THEN 'unanswered' WHEN status IS NULL THEN 'timeout'
            WHEN status <> 200 THEN 'http_error' ELSE 'bad_body' END AS reason
FROM fetch_requests LEFT JOIN bodies USING (request_id)
WHERE (status = 200 AND outcome IN ('ok', 'empty')) IS NOT TRUE
"""

DAILY_RUN_REPORT = f"""
WITH calls AS (
    SELECT coalesce(kind, 'manual') AS kind, coalesce(scheduled_at, fetched_at) AS due_at, fetched_at, status
    FROM fetch_requests FULL JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id)
)
SELECT {local_day("due_at")} AS run_day, kind, count(*) AS calls,
       count(*) FILTER (status = 200) AS succeeded,
       count(fetched_at) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(*) - count(fetched_at) AS unanswered,
       count(*) FILTER (fetched_at > due_at + INTERVAL 1 HOUR) AS caught_up,
       max(epoch_us(fetched_at) - epoch_us(due_at)) / 1e6 AS max_delay_seconds
FROM calls GROUP BY ALL
"""

FLATTEN_RECORD_FIELDS = f"""
WITH RECURSIVE {RECORD_LEAVES_CTE}
SELECT request_id, pos, path, {kind("type")} AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN CAST(value ->> '$' AS DOUBLE) END AS number_value,
       CASE WHEN kind = 'array' THEN CAST(json_array_length(value) AS INTEGER) END AS item_count
FROM leaves
"""

SCHEMA_DRIFT_REPORT = f"""
WITH {RECORDS_CTE}
SELECT key AS field, {kind("type")} AS kind, count(*) AS records, count(DISTINCT request_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, lower(key) IN {QUOTE_COLUMNS} AS in_table
FROM members GROUP BY ALL
"""

DAILY_REJECTION_REPORT = f"""
WITH {TYPED_RECORDS_CTE},
dated AS (SELECT *, CAST(timestamp AS DATE) AS day, count(*) OVER (PARTITION BY day) AS sent FROM typed_records)
SELECT day, reason, count(*) AS records, count(DISTINCT request_id) AS responses, count(*) / max(sent) AS share
FROM dated WHERE reason IS NOT NULL GROUP BY ALL
"""

RECONCILE_LANDED_WITH_STORED = f"""
WITH {RECORD_TEXTS_CTE},
landed AS (
    SELECT fetched_at AS timestamp, id, max(price) FILTER ({is_finite_positive("price")}) AS landed_price
    FROM (SELECT *, {as_double("priceusd")} AS price FROM identified) GROUP BY ALL
),
stored AS (
    SELECT timestamp, id, max(priceusd) FILTER ({is_finite_positive("priceusd")}) AS stored_price FROM asset_quotes GROUP BY ALL
)
SELECT timestamp, id,
       CASE WHEN stored.id IS NULL THEN 'landed_only' WHEN landed.id IS NULL THEN 'stored_only'
            WHEN landed_price IS NOT DISTINCT FROM stored_price THEN 'same' ELSE 'differs' END AS state,
       landed_price, stored_price
FROM landed FULL JOIN stored USING (timestamp, id)
WHERE timestamp BETWEEN (SELECT min(fetched_at) FROM api_responses) AND (SELECT max(timestamp) FROM asset_quotes)
"""

_ADDRESSES_CTE = f"""{RECORD_TEXTS_CTE},
chains AS (
    SELECT request_id, fetched_at, holder.id, chain.key AS chain, chain.value AS listed
    FROM (SELECT * FROM identified WHERE json_type(tokens) = 'OBJECT') AS holder, json_each(tokens) AS chain
    WHERE chain.type = 'ARRAY'
),
addresses AS (
    SELECT request_id, fetched_at, chains.id, chain, lower(entry.value ->> '$') AS address
    FROM chains, json_each(listed) AS entry WHERE entry.type = 'VARCHAR'
)"""

TOKEN_ADDRESS_TABLE = f"""
WITH {_ADDRESSES_CTE}
SELECT id, chain, address, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT request_id) AS responses
FROM addresses GROUP BY ALL
"""

TOKEN_FAMILIES = f"""
WITH RECURSIVE {_ADDRESSES_CTE},
holdings AS (SELECT DISTINCT id, chain, address FROM addresses WHERE NOT regexp_full_match(address, '0x0+')),
links AS (SELECT DISTINCT a.id, b.id AS other FROM holdings AS a JOIN holdings AS b USING (chain, address)),
reached AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, min(other) AS family_id, count(*) AS family_size FROM reached GROUP BY id
"""

"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from quotehouse.plans.shared_sql import (
    PRICES_CTE,
    QUOTE_SELECT_LIST,
    RECORD_TEXTS_CTE,
    TYPED_RECORDS_CTE,
    as_double,
    is_finite_positive,
)

INCREMENTAL_SNAPSHOT_LOAD = f"""
WITH {TYPED_RECORDS_CTE}
SELECT {QUOTE_SELECT_LIST} FROM accepted ANTI JOIN asset_quotes USING (timestamp, id)
QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY request_id, pos) = 1
"""

STREAM_LATEST_PRICES = f"""
WITH {RECORD_TEXTS_CTE}
FROM (SELECT id, fetched_at AS quoted_at, {as_double("priceusd")} AS priceusd FROM identified)
WHERE {is_finite_positive("priceusd")}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY quoted_at DESC, priceusd DESC) = 1
"""

STREAM_NEW_LISTINGS = f"""
WITH {RECORD_TEXTS_CTE}
SELECT id, fetched_at AS first_seen, request_id FROM identified ANTI JOIN asset_quotes USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, request_id) = 1
"""

STREAM_HOURLY_BARS = f"""
SELECT id, date_trunc('hour', timestamp) AS hour_start, first(priceusd ORDER BY timestamp, priceusd DESC) AS open,
       max(priceusd) AS high, min(priceusd) AS low, last(priceusd ORDER BY timestamp, priceusd) AS close
FROM asset_quotes WHERE {is_finite_positive("priceusd")} GROUP BY ALL
"""

STREAM_PRICE_JUMP_ALERTS = f"""
WITH {PRICES_CTE}
SELECT id, timestamp, lag(timestamp) OVER in_time AS previous_at, lag(priceusd) OVER in_time AS previous_price,
       priceusd, priceusd / previous_price - 1 AS change
FROM prices WINDOW in_time AS (PARTITION BY id ORDER BY timestamp) QUALIFY abs(change) >= 0.2
"""

STREAM_FEED_HEALTH = """
SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(back) AS window_start, count(*) AS responses,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 10 MINUTES) AS landed_late
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (SELECT DISTINCT * FROM api_responses))
GROUP BY ALL
"""

STREAM_FAILURE_INCIDENTS = """
WITH failures AS (
    SELECT DISTINCT request_id, fetched_at, coalesce(CAST(status AS VARCHAR), 'timeout') AS cause
    FROM api_responses WHERE status IS DISTINCT FROM 200
),
marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY cause ORDER BY fetched_at) + INTERVAL 30 MINUTES AS starts
    FROM failures
)
SELECT cause, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cause ORDER BY fetched_at) AS incident FROM marked)
GROUP BY cause, incident
"""

STREAM_OVERDUE_REQUESTS = """
SELECT request_id, kind, scheduled_at + INTERVAL 15 MINUTES AS deadline FROM fetch_requests AS request
WHERE NOT EXISTS (
    FROM api_responses AS response
    WHERE response.request_id = request.request_id
      AND landed_at BETWEEN scheduled_at AND scheduled_at + INTERVAL 15 MINUTES
)
"""

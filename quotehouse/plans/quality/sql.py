"""DuckDB reference queries for the data quality checks."""

from quotehouse.plans.shared_sql import (
    PRICES_CTE,
    as_double,
    as_integer,
    as_timestamp,
    as_truncated_integer,
    local_day,
    is_finite_positive,
)
from quotehouse.schemas import MEASURES


def _cast_failures_sql(col_name: str, strict_cast: str, lenient_cast: str) -> str:
    is_failed = f"{col_name} IS NOT NULL AND {lenient_cast} IS NULL"
    return f"""
    SELECT '{col_name}' AS column_name, count(*) - count({col_name}) AS missing, count({strict_cast}) AS valid,
           count({lenient_cast}) - count({strict_cast}) AS truncated, count(*) FILTER ({is_failed}) AS failed,
           min(record_id) FILTER ({is_failed}) AS first_failed_record
    FROM staged_records"""


CAST_FAILURE_REPORT = " UNION ALL ".join(
    [
        _cast_failures_sql(
            "timestamp", as_timestamp("timestamp"), as_timestamp("timestamp")
        ),
        _cast_failures_sql("rank", as_integer("rank"), as_truncated_integer("rank")),
        *(
            _cast_failures_sql(name, as_double(name), as_double(name))
            for name in MEASURES
        ),
    ]
)

DAILY_MEASURE_PROFILE = f"""
SELECT CAST(timestamp AS DATE) AS day, measure, count(*) - count(value) AS nulls,
       count(*) FILTER (isnan(value)) AS nans, count(*) FILTER (isinf(value)) AS infinite,
       count(*) FILTER (isfinite(value) AND value < 0) AS negative, count(*) FILTER (value = 0) AS zeros,
       count(*) FILTER ({is_finite_positive("value")}) AS positive,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM asset_quotes UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(MEASURES)}))
GROUP BY ALL
"""

SNAPSHOT_LOAD_AUDIT = """
WITH marked AS (
    SELECT *, count(*) OVER same_key AS copies,
           count(DISTINCT CASE WHEN NOT isnan(priceusd) THEN priceusd END) OVER same_key
           + max(CAST(priceusd IS NULL OR isnan(priceusd) AS INTEGER)) OVER same_key AS prices
    FROM asset_quotes WINDOW same_key AS (PARTITION BY timestamp, id)
)
SELECT timestamp, count(*) AS row_count, count(DISTINCT id) AS assets,
       count(DISTINCT id) FILTER (copies > 1) AS repeated_assets,
       count(DISTINCT id) FILTER (prices > 1) AS conflicting_assets,
       min(rank) AS min_rank, max(rank) AS max_rank, bool_or(index = 0) AS positional
FROM marked GROUP BY timestamp
"""

ASSET_COVERAGE_GAPS = """
WITH days AS (SELECT DISTINCT id, CAST(timestamp AS DATE) AS day FROM asset_quotes),
gaps AS (SELECT id, lag(day) OVER (PARTITION BY id ORDER BY day) + 1 AS gap_start, day - 1 AS gap_end FROM days)
SELECT *, CAST(gap_end - gap_start + 1 AS INTEGER) AS missing_days,
       CAST(gap_end - gap_start + 1 - (SELECT count(DISTINCT day) FROM days WHERE day BETWEEN gap_start AND gap_end)
            AS INTEGER) AS outage_days
FROM gaps WHERE gap_start <= gap_end
"""

MISSING_RANK_RANGES = f"""
SELECT run_day, lag(rank, 1, 0) OVER (PARTITION BY run_day ORDER BY rank) + 1 AS first_rank, rank - 1 AS last_rank,
       rank - first_rank AS missing_ranks
FROM (SELECT DISTINCT {local_day("timestamp")} AS run_day, rank FROM asset_quotes WHERE rank >= 1)
QUALIFY missing_ranks > 0
"""

SYMBOL_COLLISIONS = """
SELECT CAST(timestamp AS DATE) AS day, upper(trim(symbol, ' ')) AS ticker, count(DISTINCT id) AS assets,
       first(id ORDER BY rank, id) AS primary_id, min(rank) AS primary_rank
FROM asset_quotes WHERE ticker <> '' GROUP BY ALL HAVING assets > 1
"""

QUOTE_CONSISTENCY_CHECKS = f"""
SELECT timestamp, id, rule, count(*) AS rows_failing
FROM (
    SELECT *, 'price_not_positive' AS rule FROM asset_quotes WHERE isfinite(priceusd) AND priceusd <= 0
    UNION ALL
    SELECT *, 'negative_volume' FROM asset_quotes WHERE isfinite(volumeusd24hr) AND volumeusd24hr < 0
    UNION ALL
    SELECT *, 'supply_above_max' FROM asset_quotes
    WHERE {is_finite_positive("maxsupply")} AND isfinite(supply) AND supply > maxsupply
    UNION ALL
    SELECT *, 'cap_mismatch' FROM asset_quotes
    WHERE {is_finite_positive("priceusd")} AND {is_finite_positive("supply")} AND isfinite(marketcapusd)
      AND abs(marketcapusd - priceusd * supply) > 0.05 * (priceusd * supply)
)
GROUP BY ALL
"""

STALE_PRICE_RUNS = f"""
WITH {PRICES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp)
              - row_number() OVER (PARTITION BY id, priceusd ORDER BY timestamp) AS run
    FROM prices
)
SELECT id, min(timestamp) AS run_start, max(timestamp) AS run_end, priceusd, count(*) AS quotes
FROM numbered GROUP BY id, priceusd, run HAVING quotes >= 3 AND run_end >= run_start + INTERVAL 48 HOURS
"""

PRICE_SPIKE_DETECTION = f"""
WITH {PRICES_CTE}
SELECT *, median(priceusd) OVER nearby AS local_median, priceusd / local_median AS ratio FROM prices
WINDOW nearby AS (PARTITION BY id ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER nearby >= 3 AND (priceusd > 10 * local_median OR priceusd < local_median / 10)
"""

REPORTED_RANK_AUDIT = f"""
WITH closing AS (
    SELECT CAST(timestamp AS DATE) AS day, id, marketcapusd, rank AS reported_rank
    FROM asset_quotes WHERE {is_finite_positive("marketcapusd")}
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY timestamp DESC, marketcapusd DESC, rank) = 1
)
SELECT *, rank() OVER (PARTITION BY day ORDER BY marketcapusd DESC) AS computed_rank,
       reported_rank - computed_rank AS rank_gap
FROM closing
"""

REPORTED_CHANGE_AUDIT = f"""
WITH {PRICES_CTE},
stated AS (
    SELECT id, timestamp, priceusd, max(changepercent24hr) AS reported
    FROM prices JOIN asset_quotes USING (id, timestamp, priceusd) WHERE isfinite(changepercent24hr) GROUP BY ALL
)
SELECT stated.id, stated.timestamp, base.timestamp AS base_at, reported,
       100 * (stated.priceusd / base.priceusd - 1) AS observed
FROM stated ASOF JOIN prices AS base ON base.id = stated.id AND base.timestamp <= stated.timestamp - INTERVAL 23 HOURS
WHERE base_at >= stated.timestamp - INTERVAL 25 HOURS AND abs(observed - reported) > 10
"""

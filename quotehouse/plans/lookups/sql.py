"""DuckDB reference SQL defining the expected results of the lookup queries."""

from quotehouse.plans.shared_sql import PRICES_CTE

QUERY_FILTER_SORT_LIMIT = """
SELECT CAST(row_number() OVER (ORDER BY changepercent24hr, timestamp DESC, id, index, rank) AS INTEGER) AS position,
       index, timestamp, id, rank, changepercent24hr
FROM asset_quotes WHERE rank <= 100 QUALIFY position <= 1000
"""

BOUND_PARAMETER_QUERY = """
WITH matches AS (
    SELECT 1 AS binding, id, priceusd AS value FROM asset_quotes WHERE contains(name, '%')
    UNION ALL SELECT 2, id, volumeusd24hr FROM asset_quotes WHERE contains(name, '''')
    UNION ALL SELECT 3, id, supply FROM asset_quotes WHERE contains(name, '_')
    UNION ALL SELECT 4, id, marketcapusd FROM asset_quotes WHERE contains(name, 'Token')
    UNION ALL SELECT 5, id, priceusd FROM asset_quotes WHERE contains(name, ''' OR ''1''=''1')
)
SELECT binding, id, count(*) AS row_count, max(value) FILTER (isfinite(value)) AS max_value FROM matches GROUP BY ALL
"""

BULK_QUOTE_LOOKUPS = """
SELECT lookup_id,
       CAST(row_number() OVER (
           PARTITION BY lookup_id
           ORDER BY CASE order_by WHEN 'priceusd' THEN priceusd WHEN 'volumeusd24hr' THEN volumeusd24hr
                                  WHEN 'vwap24hr' THEN vwap24hr END NULLS LAST,
                    CASE order_by WHEN 'priceusd desc' THEN priceusd WHEN 'volumeusd24hr desc' THEN volumeusd24hr
                                  WHEN 'vwap24hr desc' THEN vwap24hr END DESC NULLS FIRST,
                    CASE order_by WHEN 'timestamp desc' THEN timestamp END DESC,
                    timestamp, index, priceusd, volumeusd24hr, vwap24hr
       ) AS INTEGER) AS position,
       index, timestamp, priceusd, volumeusd24hr, vwap24hr
FROM quote_lookups JOIN asset_quotes USING (id)
WHERE (from_ts IS NULL OR from_ts <= timestamp) AND (to_ts IS NULL OR timestamp <= to_ts)
QUALIFY coalesce(nr_to_return, 0) < 1 OR position <= nr_to_return
"""

PRICE_AS_OF_LOOKUP = f"""
WITH {PRICES_CTE}
SELECT lookup_id, lookup.id, max(timestamp) AS quoted_at, arg_max(priceusd, timestamp) AS priceusd
FROM quote_lookups AS lookup LEFT JOIN prices ON prices.id = lookup.id AND timestamp <= coalesce(to_ts, 'infinity')
GROUP BY ALL
"""

ASSET_HISTORY_LOOKUP = (
    "SELECT * FROM asset_quotes WHERE id IN (SELECT id FROM quote_lookups)"
)

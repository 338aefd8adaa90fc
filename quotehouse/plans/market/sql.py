"""DuckDB reference SQL defining the expected results of the market reports."""

from quotehouse.plans.shared_sql import (
    CAPS_CTE,
    CLOSES_CTE,
    PRICES_CTE,
    QUOTE_SELECT_LIST,
    RETURNS_CTE,
    tier,
    is_finite_positive,
)

LATEST_QUOTE_PER_ASSET = f"""
SELECT *, CAST(CAST(max(timestamp) OVER () AS DATE) - CAST(timestamp AS DATE) AS INTEGER) AS age_days FROM asset_quotes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, index DESC, {QUOTE_SELECT_LIST}) = 1
"""

DAILY_PRICE_BARS = f"""
WITH {PRICES_CTE}
SELECT id, CAST(timestamp AS DATE) AS day, arg_min(priceusd, timestamp) AS open, max(priceusd) AS high,
       min(priceusd) AS low, arg_max(priceusd, timestamp) AS close, count(*) AS quotes
FROM prices GROUP BY ALL
"""

FILLED_DAILY_PRICES = f"""
WITH {CLOSES_CTE},
calendar AS (
    SELECT id, min(day) + CAST(unnest(range(max(day) - min(day) + 1)) AS INTEGER) AS day FROM closes GROUP BY id
)
SELECT calendar.id, calendar.day, close, CAST(calendar.day - closes.day AS INTEGER) AS days_carried
FROM calendar ASOF JOIN closes ON closes.id = calendar.id AND closes.day <= calendar.day
"""

TIME_WEIGHTED_PRICE = f"""
WITH {PRICES_CTE},
spans AS (
    SELECT *, least(lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp), timestamp + INTERVAL 24 HOURS) AS until,
           CAST(timestamp AS DATE) AS first_day
    FROM prices
),
parts AS (
    SELECT id, priceusd, first_day + later AS day,
           epoch_us(least(until, CAST(day + 1 AS TIMESTAMP)))
           - epoch_us(greatest(timestamp, CAST(day AS TIMESTAMP))) AS held
    FROM (SELECT *, unnest([0, 1]) AS later FROM spans)
)
SELECT id, day, sum(priceusd * held) / sum(held) AS average_price, sum(held) / 1e6 AS covered_seconds
FROM parts WHERE held > 0 GROUP BY ALL
"""

SMOOTHED_PRICE_TREND = f"""
WITH {CLOSES_CTE}
SELECT id, day, close,
       list_reduce(so_far, lambda smoothed, next: 2 / 13 * next + 11 / 13 * smoothed) AS ema_12,
       list_reduce(so_far, lambda smoothed, next: 2 / 27 * next + 25 / 27 * smoothed) AS ema_26
FROM (SELECT *, list(close) OVER (PARTITION BY id ORDER BY day) AS so_far FROM closes)
"""

CROSS_RATES = f"""
WITH {PRICES_CTE},
busiest AS (SELECT id FROM asset_quotes GROUP BY id ORDER BY count(*) DESC, id LIMIT 1),
base AS (SELECT timestamp AS quoted_at, priceusd AS base_price FROM prices SEMI JOIN busiest USING (id))
SELECT id, timestamp, priceusd, CASE WHEN quoted_at >= timestamp - INTERVAL 24 HOURS THEN quoted_at END AS base_at,
       CASE WHEN base_at IS NOT NULL THEN priceusd / base_price END AS rate
FROM (FROM prices ANTI JOIN busiest USING (id)) ASOF LEFT JOIN base ON quoted_at <= timestamp
"""

SUPPLY_DILUTION = f"""
SELECT id, CAST(date_trunc('month', timestamp) AS DATE) AS month,
       first(supply ORDER BY timestamp, supply DESC) FILTER ({is_finite_positive("supply")}) AS first_supply,
       first(supply ORDER BY timestamp DESC, supply DESC) FILTER ({is_finite_positive("supply")}) AS last_supply,
       last_supply / first_supply - 1 AS growth,
       last_supply / max(maxsupply) FILTER ({is_finite_positive("maxsupply")}) AS issued_share
FROM asset_quotes GROUP BY id, month HAVING last_supply IS NOT NULL
"""

PERIOD_RETURNS = f"""
WITH {CLOSES_CTE}
SELECT today.*, today.close / d1.close - 1 AS return_1d, today.close / d7.close - 1 AS return_7d,
       today.close / d30.close - 1 AS return_30d
FROM closes AS today
LEFT JOIN closes AS d1 ON d1.id = today.id AND d1.day = today.day - 1
LEFT JOIN closes AS d7 ON d7.id = today.id AND d7.day = today.day - 7
LEFT JOIN closes AS d30 ON d30.id = today.id AND d30.day = today.day - 30
"""

ROLLING_PRICE_STATISTICS = f"""
WITH {RETURNS_CTE}
SELECT today.id, today.day, avg(past.close) FILTER (past.day > today.day - 7) AS mean_7d, avg(past.close) AS mean_30d,
       CAST(count(log_return) AS INTEGER) AS returns_30d, stddev_samp(log_return) * sqrt(365) AS volatility_30d
FROM closes AS today
JOIN (FROM closes LEFT JOIN returns USING (id, day)) AS past
  ON past.id = today.id AND past.day BETWEEN today.day - 29 AND today.day
GROUP BY today.id, today.day
"""

MAXIMUM_DRAWDOWN = f"""
WITH {CLOSES_CTE},
peaks AS (SELECT *, max(close) OVER (PARTITION BY id ORDER BY day) AS peak FROM closes),
troughs AS (
    SELECT id, peak, 1 - close / peak AS max_drawdown, CASE WHEN max_drawdown > 0 THEN day END AS trough_day FROM peaks
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY max_drawdown DESC, day) = 1
)
SELECT id, max_drawdown, min(day) FILTER (day <= trough_day AND close = peak) AS peak_day, trough_day,
       min(day) FILTER (day > trough_day AND close >= peak) AS recovery_day
FROM troughs JOIN closes USING (id) GROUP BY ALL
"""

MARKET_BETA = f"""
WITH {RETURNS_CTE}
SELECT id, CAST(count(*) AS INTEGER) AS days,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(log_return, market) END AS beta,
       avg(log_return) - beta * avg(market) AS alpha,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT log_return) > 1
            THEN corr(log_return, market) ** 2 END AS r_squared
FROM (SELECT *, avg(log_return) OVER (PARTITION BY day) AS market FROM returns)
GROUP BY id HAVING days >= 20
"""

RETURN_CORRELATIONS = f"""
WITH {RETURNS_CTE},
largest AS (
    SELECT id FROM asset_quotes WHERE {is_finite_positive("marketcapusd")} GROUP BY id ORDER BY max(marketcapusd) DESC, id LIMIT 100
),
chosen AS (FROM returns SEMI JOIN largest USING (id))
SELECT a.id AS id_a, b.id AS id_b, CAST(count(*) AS INTEGER) AS common_days,
       CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM chosen AS a JOIN chosen AS b ON a.day = b.day AND a.id < b.id
GROUP BY ALL HAVING common_days >= 20
"""

TOP_TEN_PER_DAY = """
WITH closing AS (
    SELECT *, CAST(timestamp AS DATE) AS day FROM asset_quotes
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY timestamp DESC, rank, priceusd DESC NULLS LAST, symbol) = 1
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rank, id) AS INTEGER) AS place,
       id, rank, symbol, timestamp, priceusd
FROM closing QUALIFY place <= 10
"""

DAILY_TOP_MOVERS = f"""
WITH {RETURNS_CTE},
sided AS (SELECT *, growth - 1 AS change, if(growth > 1, 'gainer', 'loser') AS side FROM changes WHERE growth <> 1)
SELECT day, side, CAST(row_number() OVER (PARTITION BY day, side ORDER BY abs(change) DESC, id) AS INTEGER) AS place,
       id, close, change
FROM sided QUALIFY place <= 10
"""

DAILY_LISTING_CHANGES = """
WITH ranks AS (
    SELECT id, CAST(timestamp AS DATE) AS day, first(rank ORDER BY timestamp DESC, rank) AS rank
    FROM asset_quotes GROUP BY ALL
),
pairs AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM (SELECT DISTINCT day FROM ranks)
    QUALIFY previous_day IS NOT NULL
),
newer AS (SELECT day, previous_day, id, rank AS new_rank FROM pairs JOIN ranks USING (day)),
older AS (SELECT pairs.*, id, rank AS old_rank FROM pairs JOIN ranks ON ranks.day = previous_day)
SELECT day, id, previous_day,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'moved' END AS change,
       old_rank, new_rank
FROM newer FULL JOIN older USING (day, previous_day, id) WHERE old_rank IS DISTINCT FROM new_rank
"""

RANK_TIER_TRANSITIONS = f"""
WITH ranks AS (
    SELECT id, CAST(date_trunc('month', timestamp) AS DATE) AS month, first(rank ORDER BY timestamp DESC, rank) AS rank
    FROM asset_quotes GROUP BY ALL
),
newer AS (SELECT id, month, {tier("rank")} AS tier FROM ranks),
older AS (SELECT id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, tier FROM newer)
SELECT month, coalesce(older.tier, 'absent') AS from_tier, coalesce(newer.tier, 'absent') AS to_tier, count(*) AS assets
FROM newer FULL JOIN older USING (id, month)
WHERE month > (SELECT min(month) FROM ranks) AND month <= (SELECT max(month) FROM ranks)
GROUP BY ALL
"""

VOLUME_ROLLUP = f"""
WITH closing AS (
    SELECT id, strftime(timestamp, '%Y-%m') AS period, {tier("rank")} AS band, volumeusd24hr FROM asset_quotes
    WHERE isfinite(volumeusd24hr) AND volumeusd24hr >= 0
    QUALIFY row_number() OVER (
        PARTITION BY id, CAST(timestamp AS DATE) ORDER BY timestamp DESC, volumeusd24hr DESC, rank
    ) = 1
)
SELECT coalesce(period, 'all') AS month, coalesce(band, 'all') AS tier, count(*) AS asset_days,
       count(DISTINCT id) AS assets, sum(volumeusd24hr) AS volume_usd
FROM closing GROUP BY CUBE (period, band) HAVING count(*) > 0
"""

_RANKED_CAPS_CTE = f"""{CAPS_CTE},
placed AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cap DESC, id) AS place FROM caps)"""

MARKET_DOMINANCE = f"""
WITH {_RANKED_CAPS_CTE}
SELECT day, count(*) AS assets, sum(cap) AS total_cap, arg_min(id, place) AS leader_id, max(share) AS leader_share,
       sum(share) FILTER (place <= 10) AS top_ten_share, sum(share * share) AS concentration
FROM (SELECT *, cap / sum(cap) OVER (PARTITION BY day) AS share FROM placed) GROUP BY day
"""

CAP_WEIGHTED_INDEX = f"""
WITH {RETURNS_CTE}, {_RANKED_CAPS_CTE},
days AS (
    SELECT returns.day, CAST(count(*) AS INTEGER) AS members, sum(cap * growth) / sum(cap) AS growth
    FROM returns JOIN placed ON placed.id = returns.id AND placed.day = returns.day - 1 AND place <= 100 GROUP BY ALL
)
SELECT *, 1000 * product(growth) OVER (ORDER BY day) AS level FROM days
"""

CAPPED_INDEX_WEIGHTS = f"""
WITH RECURSIVE {_RANKED_CAPS_CTE},
members AS (
    SELECT day, id, cap / sum(cap) OVER (PARTITION BY day) AS raw_weight, count(*) OVER (PARTITION BY day) AS size
    FROM placed WHERE place <= 100
),
passes AS (
    SELECT *, 0 AS pass, raw_weight AS weight FROM members
    UNION ALL
    SELECT day, id, raw_weight, size, pass + 1,
           CASE WHEN size <= 10 THEN 1 / size WHEN weight >= 0.1 THEN 0.1
                ELSE raw_weight * (1 - 0.1 * count(*) FILTER (weight >= 0.1) OVER (PARTITION BY day))
                     / sum(raw_weight) FILTER (weight < 0.1) OVER (PARTITION BY day) END
    FROM passes WHERE pass < 12
)
SELECT day, id, raw_weight, weight FROM passes WHERE pass = 12
"""

MOMENTUM_BACKTEST = f"""
WITH {RETURNS_CTE},
tested AS (
    SELECT returns.id, lookback, log_return, before.close > older.close AS held,
           lag(before.close > older.close, 1, false)
               OVER (PARTITION BY returns.id, lookback ORDER BY returns.day) AS was_held
    FROM (SELECT *, unnest([7, 14, 28]) AS lookback FROM returns) AS returns
    JOIN closes AS before ON before.id = returns.id AND before.day = returns.day - 1
    JOIN closes AS older ON older.id = returns.id AND older.day = returns.day - lookback - 1
)
SELECT id, lookback, CAST(count(*) AS INTEGER) AS tested_days, CAST(count(*) FILTER (held) AS INTEGER) AS held_days,
       CAST(count(*) FILTER (held AND NOT was_held) AS INTEGER) AS entries,
       exp(coalesce(sum(log_return) FILTER (held), 0)) AS strategy_growth, exp(sum(log_return)) AS baseline_growth
FROM tested GROUP BY ALL
"""

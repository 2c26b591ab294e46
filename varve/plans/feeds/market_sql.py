"""DuckDB SQL for the expected results of the market series jobs."""

MARKET_SERIES_EXTRACT_SQL = """
SELECT * FROM market_series
WHERE (metric = 'close' AND series_date >= '2024-03-01' AND series_date < '2024-03-30')
   OR (metric = 'shares' AND series_date >= '2020-12-01' AND series_date < '2020-12-31')
QUALIFY row_number()
    OVER (PARTITION BY symbol, metric, series_date ORDER BY fetched_at DESC, amount DESC) = 1
"""

MARKET_SERIES_UPSERT_SQL = """
WITH offers AS (
    FROM (SELECT DISTINCT * FROM market_series)
    QUALIFY count(*) OVER (PARTITION BY symbol, metric, series_date, fetched_at) = 1
), changes AS (
    FROM offers
    WINDOW point AS (PARTITION BY symbol, metric, series_date ORDER BY fetched_at)
    QUALIFY row_number() OVER point = 1 OR amount IS DISTINCT FROM lag(amount) OVER point
)
SELECT symbol, metric, series_date, last(amount ORDER BY fetched_at) AS amount,
       min(fetched_at) AS inserted_at, max(fetched_at) AS changed_at, count(*) - 1 AS update_count
FROM changes GROUP BY symbol, metric, series_date
"""

MARKET_VALUE_AS_OF_SQL = """
WITH points AS (
    FROM market_series WHERE NOT isnan(amount)
    QUALIFY row_number()
        OVER (PARTITION BY symbol, metric, series_date ORDER BY fetched_at DESC, amount DESC) = 1
)
SELECT c.symbol, c.series_date, c.amount AS close_price, s.series_date AS shares_date,
       s.amount AS share_count, c.amount * s.amount AS market_value
FROM (FROM points WHERE metric = 'close') c
ASOF LEFT JOIN (FROM points WHERE metric = 'shares') s
    ON c.symbol = s.symbol AND c.series_date >= s.series_date
"""

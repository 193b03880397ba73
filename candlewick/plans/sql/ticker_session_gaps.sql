-- Sessions each ticker misses between its first and last candle.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
calendar AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS session_no
  FROM (SELECT DISTINCT CAST(time_stamp AS DATE) AS trade_date FROM fact_candles)
),
per_ticker AS (
  SELECT ticker, min(CAST(time_stamp AS DATE)) AS first_date, max(CAST(time_stamp AS DATE)) AS last_date,
         count(DISTINCT CAST(time_stamp AS DATE)) AS sessions
  FROM fact_candles GROUP BY ticker
)
SELECT p.ticker, p.first_date, p.last_date, p.sessions, l.session_no - f.session_no + 1 AS span,
       l.session_no - f.session_no + 1 - p.sessions AS missing
FROM per_ticker p
JOIN calendar f ON f.trade_date = p.first_date
JOIN calendar l ON l.trade_date = p.last_date

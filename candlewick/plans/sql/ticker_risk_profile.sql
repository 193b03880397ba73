-- Volatility, sensitivity to the market and deepest fall per ticker.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
{{sessions}}
compared AS (
  SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market_return,
         close / max(close) OVER (PARTITION BY ticker ORDER BY time_stamp) - 1 AS fall
  FROM priced
)
SELECT ticker, count(*) AS sessions, stddev_samp(daily_return) AS volatility,
       CASE WHEN min(market_return) FILTER (daily_return IS NOT NULL) < max(market_return) FILTER (daily_return IS NOT NULL)
            THEN covar_samp(daily_return, market_return)
                   / var_samp(market_return) FILTER (daily_return IS NOT NULL) END AS beta,
       min(fall) AS max_drawdown
FROM compared GROUP BY ticker

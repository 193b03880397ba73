-- Candle tickers no company version carries.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}} done AS (SELECT 1)
SELECT ticker, count(*) AS candles, min(batch_date) AS first_date, max(batch_date) AS last_date
FROM candle_content WHERE ticker NOT IN (SELECT company_ticket FROM dim_companies) GROUP BY ticker

-- The money traded per exchange and month, without OTC candles.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}} done AS (SELECT 1)
SELECT c.company_exchange_name, CAST(year(f.batch_date) AS INTEGER) AS year, monthname(f.batch_date) AS month,
       count(*) AS candles, sum(f.vwap * f.volume) AS traded_value
FROM fact_candles f JOIN dim_companies c ON c.company_id = f.company_id
WHERE NOT f.is_otc GROUP BY ALL

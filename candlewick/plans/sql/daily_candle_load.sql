-- The daily candle job run for every landed date: all of fact_candles.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}} done AS (SELECT 1)
SELECT * FROM fact_candles

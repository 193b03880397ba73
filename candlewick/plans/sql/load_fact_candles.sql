-- fact_candles over every candle file.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}} done AS (SELECT 1)
SELECT * FROM fact_candles

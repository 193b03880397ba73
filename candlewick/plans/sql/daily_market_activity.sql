-- Daily totals over fact_candles.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}} done AS (SELECT 1)
SELECT CAST(time_stamp AS DATE) AS trade_date, CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(sum(trades) AS BIGINT) AS total_trades, count(*) FILTER (WHERE is_otc) AS otc_rows
FROM fact_candles GROUP BY 1

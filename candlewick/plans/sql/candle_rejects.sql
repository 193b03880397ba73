-- Known candles lacking VWAP or trades.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}} done AS (SELECT 1)
SELECT ticker, batch_date, time_stamp, CASE WHEN vwap IS NULL THEN 'null_vwap' ELSE 'null_trades' END AS reason
FROM known_candles WHERE vwap IS NULL OR trades IS NULL

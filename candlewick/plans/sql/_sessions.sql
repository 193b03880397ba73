-- Each ticker's sessions with a close above 0, the time of the one before and the return since.
series AS (
  SELECT ticker, time_stamp, CAST(time_stamp AS DATE) AS trade_date,
         arg_max(close, struct_pack(v := volume, c := close)) AS close
  FROM fact_candles GROUP BY ticker, time_stamp
),
priced AS (
  SELECT *, lag(time_stamp) OVER w AS previous, close / lag(close) OVER w - 1 AS daily_return
  FROM series WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY time_stamp)
),

-- fact_candles of loading every candle file at once.
candle_content AS (
  SELECT DISTINCT
         strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS batch_date,
         ticker, make_timestamp(session_ms * 1000) AS time_stamp,
         open_price AS open, high_price AS high, low_price AS low, close_price AS close, vwap,
         CAST(round_even(volume, 0) AS BIGINT) AS volume, trade_count AS trades, coalesce(otc, false) AS is_otc
  FROM ohlc_feed
),
known_candles AS (
  SELECT c.*, d.company_id FROM candle_content c
  JOIN (SELECT company_ticket, max(company_id) AS company_id FROM dim_companies GROUP BY company_ticket) d
    ON d.company_ticket = c.ticker
),
fact_candles AS (
  SELECT company_id, ticker, batch_date,
         (year(batch_date) * 10000 + month(batch_date) * 100 + day(batch_date))::BIGINT AS time_id,
         time_stamp, open, high, low, close, vwap, volume, trades, is_otc
  FROM known_candles WHERE vwap IS NOT NULL AND trades IS NOT NULL
),

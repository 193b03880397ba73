-- Candle records in warehouse names and types.
SELECT src_file, src_pos, strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS batch_date, ticker, make_timestamp(session_ms * 1000) AS time_stamp,
       open_price AS open, high_price AS high, low_price AS low, close_price AS close, vwap,
       CAST(round_even(volume, 0) AS BIGINT) AS volume, trade_count AS trades, coalesce(otc, false) AS is_otc
FROM (SELECT *, row_number() OVER (PARTITION BY src_file, src_pos) AS k FROM ohlc_feed) WHERE k = 1

-- One calendar row per batch date with candles or news.
WITH dates AS (
  SELECT DISTINCT strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS date
  FROM (SELECT src_file FROM ohlc_feed UNION ALL SELECT src_file FROM news_feed)
)
SELECT (year(date) * 10000 + month(date) * 100 + day(date))::BIGINT AS time_id, date,
       dayname(date) AS day_of_week, monthname(date) AS month, CAST(quarter(date) AS VARCHAR) AS quarter,
       CAST(year(date) AS INTEGER) AS year
FROM dates WHERE date IS NOT NULL

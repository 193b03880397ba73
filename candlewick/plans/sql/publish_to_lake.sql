-- Records and landed files per lake dataset and batch date.
WITH landed AS (
  SELECT 'markets' AS dataset, src_file, src_pos FROM market_hours
  UNION ALL SELECT 'companies', src_file, src_pos FROM company_listings
  UNION ALL SELECT 'ohlc', src_file, src_pos FROM ohlc_feed
  UNION ALL SELECT 'news', src_file, src_pos FROM news_feed
)
SELECT dataset,
       strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS batch_date,
       count(DISTINCT src_file || chr(0) || CAST(src_pos AS VARCHAR)) AS records,
       count(DISTINCT src_file) AS files
FROM landed GROUP BY 1, 2

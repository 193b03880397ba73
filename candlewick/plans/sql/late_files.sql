-- Landed files that arrived more than a day after their batch date.
WITH files AS (
  SELECT 'markets' AS dataset, src_file, max(landed_at) AS landed_at, count(DISTINCT src_pos) AS records FROM market_hours GROUP BY src_file
  UNION ALL SELECT 'companies', src_file, max(landed_at), count(DISTINCT src_pos) FROM company_listings GROUP BY src_file
  UNION ALL SELECT 'ohlc', src_file, max(landed_at), count(DISTINCT src_pos) FROM ohlc_feed GROUP BY src_file
  UNION ALL SELECT 'news', src_file, max(landed_at), count(DISTINCT src_pos) FROM news_feed GROUP BY src_file
),
dated AS (
  SELECT *, strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS batch_date,
         CAST(landed_at AS DATE) AS landed_date
  FROM files
)
SELECT dataset, src_file, batch_date, landed_date, datediff('day', batch_date, landed_date) AS days_late, records
FROM dated WHERE datediff('day', batch_date, landed_date) > 1

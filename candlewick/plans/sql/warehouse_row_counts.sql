-- Row counts of the seven warehouse tables.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
{{news}} done AS (SELECT 1)
SELECT 'dim_time' AS table_name, (SELECT count(DISTINCT strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE) FROM (SELECT src_file FROM ohlc_feed UNION ALL SELECT src_file FROM news_feed)) AS row_count
UNION ALL SELECT 'dim_companies', (SELECT count(*) FROM dim_companies)
UNION ALL SELECT 'dim_topics', (SELECT count(*) FROM dim_topics)
UNION ALL SELECT 'dim_news', (SELECT count(*) FROM news)
UNION ALL SELECT 'fact_candles', (SELECT count(*) FROM fact_candles)
UNION ALL SELECT 'fact_news_topics', (SELECT count(*) FROM fact_news_topics)
UNION ALL SELECT 'fact_news_companies', (SELECT count(*) FROM fact_news_companies)

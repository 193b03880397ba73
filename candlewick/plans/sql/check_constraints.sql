-- Key uniqueness and foreign keys of the built tables, one violation count per rule.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
{{news}}
dim_time AS (
  SELECT DISTINCT (year(d) * 10000 + month(d) * 100 + day(d))::BIGINT AS time_id, d AS date FROM (
    SELECT strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS d
    FROM (SELECT src_file FROM ohlc_feed UNION ALL SELECT src_file FROM news_feed)
  ) WHERE d IS NOT NULL
)
SELECT 'regions_name_unique' AS rule,
       CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM regions GROUP BY region_name)) AS BIGINT) AS violations
UNION ALL SELECT 'exchanges_region_fk',
       (SELECT count(*) FROM exchanges e WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE r.region_id = e.exchange_region_id))
UNION ALL SELECT 'companies_key_unique',
       CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM companies GROUP BY company_ticket, company_is_delisted)) AS BIGINT)
UNION ALL SELECT 'companies_sic_fk',
       (SELECT count(*) FROM companies c WHERE NOT EXISTS (SELECT 1 FROM sicindustries s WHERE s.sic_id = c.company_sic_id))
UNION ALL SELECT 'dim_companies_id_unique',
       CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_companies GROUP BY company_id)) AS BIGINT)
UNION ALL SELECT 'dim_time_date_unique',
       CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_time GROUP BY date)) AS BIGINT)
UNION ALL SELECT 'fact_candles_company_fk',
       (SELECT count(*) FROM fact_candles f WHERE NOT EXISTS (SELECT 1 FROM dim_companies d WHERE d.company_id = f.company_id))
UNION ALL SELECT 'fact_candles_time_fk',
       (SELECT count(*) FROM fact_candles f WHERE NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.time_id = f.time_id))
UNION ALL SELECT 'fact_news_topics_fk',
       (SELECT count(*) FROM fact_news_topics f
        WHERE NOT EXISTS (SELECT 1 FROM news n WHERE n.news_id = f.news_id)
           OR NOT EXISTS (SELECT 1 FROM dim_topics t WHERE t.topic_id = f.topic_id))
UNION ALL SELECT 'fact_news_companies_fk',
       (SELECT count(*) FROM fact_news_companies f
        WHERE NOT EXISTS (SELECT 1 FROM news n WHERE n.news_id = f.news_id)
           OR NOT EXISTS (SELECT 1 FROM dim_companies d WHERE d.company_id = f.company_id))

-- Each industry sector's traded volume and share of the month's volume, current versions only.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
totals AS (
  SELECT CAST(date_trunc('month', CAST(f.time_stamp AS DATE)) AS DATE) AS period_start,
         c.company_industry_sector AS sector, CAST(sum(f.volume) AS BIGINT) AS total_volume
  FROM fact_candles f JOIN current_companies c ON c.company_id = f.company_id
  GROUP BY 1, 2
)
SELECT period_start, sector, total_volume,
       CASE WHEN sum(total_volume) OVER (PARTITION BY period_start) <> 0
            THEN total_volume / sum(total_volume) OVER (PARTITION BY period_start) END AS share
FROM totals

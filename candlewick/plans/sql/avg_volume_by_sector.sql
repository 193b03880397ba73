-- Mean volume per candle by industry sector of current versions, ranked.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}} means AS (
  SELECT c.company_industry_sector AS sector, CAST(round(avg(f.volume)) AS BIGINT) AS avg_volume
  FROM fact_candles f JOIN current_companies c ON c.company_id = f.company_id GROUP BY 1
)
SELECT sector, avg_volume, CAST(row_number() OVER (ORDER BY avg_volume DESC, sector ASC NULLS LAST) AS INTEGER) AS rank
FROM means

-- The ten company names with the most volume over current versions.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}} totals AS (
  SELECT c.company_name, CAST(sum(f.volume) AS BIGINT) AS total_volume, CAST(sum(f.trades) AS BIGINT) AS total_trades
  FROM fact_candles f JOIN current_companies c ON c.company_id = f.company_id GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, company_name ASC NULLS LAST) AS INTEGER) AS rank,
       company_name, total_volume, total_trades
FROM totals ORDER BY total_volume DESC, company_name ASC NULLS LAST LIMIT 10

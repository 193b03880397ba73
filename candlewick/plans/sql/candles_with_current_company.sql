-- Candles of current company versions with their labels.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}} done AS (SELECT 1)
SELECT f.ticker, CAST(f.time_stamp AS DATE) AS trade_date, f.volume, f.trades,
       c.company_name, c.company_industry_sector, c.company_sic_sector
FROM fact_candles f JOIN current_companies c ON c.company_id = f.company_id

-- Every pull's export appended as dim_companies versions, and the current version per ticker.
exports AS (
  SELECT c.company_id AS master_id, c.batch_date, c.company_name, c.company_ticket, c.company_is_delisted,
         c.company_category, c.company_currency, c.company_location,
         e.exchange_name, r.region_name, i.industry_name, i.industry_sector, s.sic_industry, s.sic_sector
  FROM companies c
  LEFT JOIN exchanges e ON e.exchange_id = c.company_exchange_id
  LEFT JOIN regions r ON r.region_id = e.exchange_region_id
  LEFT JOIN industries i ON i.industry_id = c.company_industry_id
  LEFT JOIN sicindustries s ON s.sic_id = c.company_sic_id
),
dim_companies AS (
  SELECT row_number() OVER (ORDER BY batch_date, master_id) AS company_id, batch_date,
         company_name, company_ticket, company_is_delisted, company_category, company_currency, company_location,
         exchange_name AS company_exchange_name, region_name AS company_region_name,
         industry_name AS company_industry_name, industry_sector AS company_industry_sector,
         sic_industry AS company_sic_industry, sic_sector AS company_sic_sector
  FROM exports
),
current_companies AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_ticket ORDER BY batch_date DESC, company_id DESC) AS k
    FROM dim_companies
  ) WHERE k = 1
),

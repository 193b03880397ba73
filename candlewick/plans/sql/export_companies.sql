-- Every pull's export of the companies it first stored.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT master_id, company_name, company_ticket, company_is_delisted, company_category, company_currency,
       company_location, exchange_name, region_name, industry_name, industry_sector, sic_industry, sic_sector
FROM exports

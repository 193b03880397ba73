-- The companies master table.
WITH RECURSIVE {{landing}}
{{master}} done AS (SELECT 1)
SELECT company_id, company_exchange_id, company_industry_id, company_sic_id, company_name, company_ticket,
       company_is_delisted, company_category, company_currency, company_location FROM companies

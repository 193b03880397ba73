-- The first ten dim_companies rows by id.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT company_id, batch_date, company_ticket, company_name, company_is_delisted
FROM dim_companies ORDER BY company_id LIMIT 10

-- The highest company_id of every ticker.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT company_ticket, company_id, company_name, company_is_delisted, batch_date FROM (
  SELECT *, row_number() OVER (PARTITION BY company_ticket ORDER BY company_id DESC) AS k FROM dim_companies
) WHERE k = 1

-- The industries master table.
WITH RECURSIVE {{landing}}
{{master}} done AS (SELECT 1)
SELECT industry_id, industry_name, industry_sector FROM industries

-- Current companies per sector.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT company_industry_sector AS sector, count(*) AS companies FROM current_companies GROUP BY 1

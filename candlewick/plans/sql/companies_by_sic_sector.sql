-- Current companies per sic_sector.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT company_sic_sector AS sic_sector, count(*) AS companies FROM current_companies GROUP BY 1

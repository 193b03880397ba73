-- Current companies per category.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT company_category AS category, count(*) AS companies FROM current_companies GROUP BY 1

-- Current companies per is_delisted.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT company_is_delisted AS is_delisted, count(*) AS companies FROM current_companies GROUP BY 1

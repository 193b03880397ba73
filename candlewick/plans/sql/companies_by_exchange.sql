-- Current companies per exchange_name.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT company_exchange_name AS exchange_name, count(*) AS companies FROM current_companies GROUP BY 1

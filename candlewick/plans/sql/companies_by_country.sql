-- Current companies per country, the text after the last semicolon-space of the location.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT string_split(company_location, '; ')[-1] AS country, count(*) AS companies FROM current_companies GROUP BY 1

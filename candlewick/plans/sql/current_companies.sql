-- The current version of every ticker.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT * FROM current_companies

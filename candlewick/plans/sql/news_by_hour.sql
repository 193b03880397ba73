-- Articles per hour of publication.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT CAST(hour(published_at) AS INTEGER) AS hour, count(*) AS articles FROM news GROUP BY 1

-- Articles per source.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT source, count(*) AS articles FROM news GROUP BY source

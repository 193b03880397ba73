-- dim_companies: every pull's export as versions stamped with the pull date.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}} done AS (SELECT 1)
SELECT * FROM dim_companies

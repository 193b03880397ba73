-- The regions master table.
WITH RECURSIVE {{landing}}
{{master}} done AS (SELECT 1)
SELECT region_id, region_name, region_local_open, region_local_close FROM regions

-- The exchanges master table.
WITH RECURSIVE {{landing}}
{{master}} done AS (SELECT 1)
SELECT exchange_id, exchange_name, exchange_region_id FROM exchanges

-- The SIC industries master table.
WITH RECURSIVE {{landing}}
{{master}} done AS (SELECT 1)
SELECT sic_id, sic_industry, sic_sector FROM sicindustries

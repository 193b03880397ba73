-- Screened company records that would break a master-table constraint.
WITH RECURSIVE {{landing}}
{{master}} done AS (SELECT 1)
SELECT src_file, src_pos, ticker, reason FROM tagged_companies WHERE reason IS NOT NULL

-- Mentioned tickers no company version carries.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT ticker, count(*) AS mentions, count(DISTINCT news_id) AS articles FROM mention_entries
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT company_ticket FROM dim_companies) GROUP BY ticker

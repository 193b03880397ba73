-- Distinct topic names per batch date with the articles listing them.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT batch_date, topic_name, count(DISTINCT news_id) AS articles FROM topic_entries
WHERE topic_name IS NOT NULL GROUP BY batch_date, topic_name

-- fact_news_topics: one row per article and listed topic.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT news_id, src_file, src_pos, topic_id, topic_name, relevance_score FROM fact_news_topics

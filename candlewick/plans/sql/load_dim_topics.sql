-- dim_topics: topic names by first appearance.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT topic_id, topic_name FROM dim_topics

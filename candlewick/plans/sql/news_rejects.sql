-- Selected news records the warehouse cannot store.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT src_file, src_pos, time_published, reason FROM selected_news WHERE reason IS NOT NULL

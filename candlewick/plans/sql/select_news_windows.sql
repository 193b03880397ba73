-- Records kept by the per-crawl window choice.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT src_file, src_pos, request_window, url, cap_reached FROM selected_news

-- The daily news job run for every landed date: all of dim_news.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT news_id, src_file, src_pos, batch_date, time_id, title, url, published_at, authors, summary, source,
       overall_sentiment_score, overall_sentiment_label FROM news

-- fact_news_companies: one row per article and known ticker mention.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}} done AS (SELECT 1)
SELECT news_id, src_file, src_pos, ticker, company_id, relevance_score, ticker_sentiment_score,
       ticker_sentiment_label FROM fact_news_companies

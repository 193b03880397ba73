-- News records with window tag, publication time and numeric scores.
WITH RECURSIVE {{landing}} {{news}} done AS (SELECT 1)
SELECT src_file, src_pos, batch_date, request_window, title, url, published_at, authors, summary, source,
       overall_sentiment_score, overall_sentiment_label,
       CASE WHEN topics IS NOT NULL THEN list_transform(topics, lambda t: {'topic': t.topic, 'relevance_score': CASE WHEN regexp_full_match(t.relevance_score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(t.relevance_score) AS DOUBLE) END}) END AS topics,
       CASE WHEN ticker_sentiment IS NOT NULL THEN list_transform(ticker_sentiment, lambda m: {'ticker': m.ticker,
            'relevance_score': CASE WHEN regexp_full_match(m.relevance_score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(m.relevance_score) AS DOUBLE) END,
            'ticker_sentiment_score': CASE WHEN regexp_full_match(m.ticker_sentiment_score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(m.ticker_sentiment_score) AS DOUBLE) END,
            'ticker_sentiment_label': m.ticker_sentiment_label}) END AS ticker_sentiment
FROM news_records

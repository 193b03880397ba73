-- Per ticker and session, the latest daily news sentiment on or before the session date.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
{{news}}
series AS (
  SELECT ticker, time_stamp, CAST(time_stamp AS DATE) AS trade_date,
         arg_max(close, struct_pack(v := volume, c := close)) AS close
  FROM fact_candles GROUP BY ticker, time_stamp
),
sessions AS (
  SELECT ticker, trade_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
  FROM series WINDOW w AS (PARTITION BY ticker ORDER BY time_stamp)
),
daily AS (
  SELECT ticker, CAST(published_at AS DATE) AS news_date, count(*) AS mentions,
         CASE WHEN sum(relevance_score) <> 0
              THEN sum(relevance_score * ticker_sentiment_score) / sum(relevance_score) END AS weighted_score
  FROM fact_news_companies GROUP BY 1, 2
)
SELECT s.ticker, s.trade_date, s.close, s.daily_return, d.news_date,
       CAST(datediff('day', d.news_date, s.trade_date) AS INTEGER) AS days_since_news, d.mentions, d.weighted_score
FROM sessions s ASOF LEFT JOIN daily d ON d.ticker = s.ticker AND s.trade_date >= d.news_date

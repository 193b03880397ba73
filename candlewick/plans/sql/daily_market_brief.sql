-- The ten biggest gainers and losers of each trading date with the article that most concerns each.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
{{news}}
{{sessions}}
sides AS (
  SELECT *, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side FROM priced WHERE daily_return <> 0
),
picks AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, ticker) AS INTEGER) AS rank
    FROM sides
  ) WHERE rank <= 10
),
articles AS (
  SELECT p.ticker, p.time_stamp, f.news_id, n.title,
         row_number() OVER (PARTITION BY p.ticker, p.time_stamp
                            ORDER BY f.relevance_score DESC, f.published_at DESC, f.src_file, f.src_pos) AS k
  FROM picks p
  JOIN fact_news_companies f ON f.ticker = p.ticker AND f.published_at > p.previous AND f.published_at <= p.time_stamp
  JOIN news n ON n.news_id = f.news_id
),
found AS (
  SELECT ticker, time_stamp, count(DISTINCT news_id) AS articles, max(title) FILTER (k = 1) AS headline
  FROM articles GROUP BY ticker, time_stamp
)
SELECT p.trade_date, p.side, p.rank, p.ticker, c.company_name, p.close, p.daily_return,
       coalesce(f.articles, 0) AS articles, f.headline
FROM picks p
LEFT JOIN current_companies c ON c.company_ticket = p.ticker
LEFT JOIN found f ON f.ticker = p.ticker AND f.time_stamp = p.time_stamp

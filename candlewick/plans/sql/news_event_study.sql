-- Mean returns beyond the market's in the five sessions before and after good and bad news.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
{{news}}
{{sessions}}
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY time_stamp) AS nth,
         daily_return - avg(daily_return) OVER (PARTITION BY trade_date) AS abnormal
  FROM priced
),
judged AS (
  SELECT p.ticker, p.nth, avg(CAST(f.ticker_sentiment_score AS DECIMAL(18, 8))) AS score
  FROM numbered p
  JOIN fact_news_companies f ON f.ticker = p.ticker AND f.published_at > p.previous AND f.published_at <= p.time_stamp
  GROUP BY p.ticker, p.nth
),
events AS (
  SELECT ticker, nth, CASE WHEN round(score, 10) >= 0.35 THEN 'good' ELSE 'bad' END AS direction
  FROM judged WHERE abs(round(score, 10)) >= 0.35
)
SELECT e.direction, CAST(s.nth - e.nth AS INTEGER) AS "offset", count(*) AS events, avg(s.abnormal) AS mean_abnormal,
       CASE WHEN min(s.abnormal) < max(s.abnormal)
            THEN avg(s.abnormal) / (stddev_samp(s.abnormal) / sqrt(count(*))) END AS t_stat
FROM events e JOIN numbered s ON s.ticker = e.ticker AND s.nth BETWEEN e.nth - 5 AND e.nth + 5
WHERE s.abnormal IS NOT NULL
GROUP BY e.direction, s.nth - e.nth

-- Industry sectors ranked by trend, forecast, news of the last 30 days and volume of the last 20 dates.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
{{news}}
bars AS (
  SELECT ticker, time_stamp, CAST(time_stamp AS DATE) AS trade_date, max(volume) AS volume,
         arg_max(close, struct_pack(v := volume, c := close)) AS close
  FROM fact_candles GROUP BY ticker, time_stamp
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY time_stamp DESC) AS k,
         dense_rank() OVER (ORDER BY trade_date DESC) AS nth
  FROM bars
),
tickers AS (
  SELECT ticker, max(close) FILTER (k = 1) AS close,
         sum(close::DECIMAL(20, 8)) FILTER (k <= 5) * count(*) FILTER (k <= 20)
           > sum(close::DECIMAL(20, 8)) FILTER (k <= 20) * count(*) FILTER (k <= 5) AS rises,
         CASE WHEN count(*) FILTER (k <= 20) < 2 THEN NULL
              WHEN min(close) FILTER (k <= 20) = max(close) FILTER (k <= 20) THEN max(close) FILTER (k <= 20)
              ELSE regr_intercept(close, -k) FILTER (k <= 20) END AS forecast,
         sum(volume) FILTER (nth <= 20) AS new_volume, sum(volume) FILTER (nth BETWEEN 21 AND 40) AS old_volume
  FROM numbered GROUP BY ticker
),
moods AS (
  SELECT ticker, sum(relevance_score) AS relevance, sum(relevance_score * ticker_sentiment_score) AS mood
  FROM fact_news_companies, (SELECT max(time_stamp) AS latest FROM bars)
  WHERE published_at BETWEEN latest - INTERVAL 720 HOUR AND latest
  GROUP BY ticker
),
sectors AS (
  SELECT c.company_industry_sector AS sector, count(*) AS members, avg(CASE WHEN rises THEN 1 ELSE 0 END) AS up_share,
         avg(forecast / close - 1) FILTER (close > 0) AS forecast_return,
         sum(mood) / nullif(sum(relevance), 0) AS sentiment,
         sum(new_volume)::DOUBLE / nullif(sum(old_volume), 0) - 1 AS volume_change
  FROM tickers t JOIN current_companies c ON c.company_ticket = t.ticker LEFT JOIN moods m ON m.ticker = t.ticker
  GROUP BY c.company_industry_sector
),
scored AS (
  SELECT *, (rank() OVER (ORDER BY up_share DESC NULLS LAST) + rank() OVER (ORDER BY forecast_return DESC NULLS LAST)
             + rank() OVER (ORDER BY sentiment DESC NULLS LAST) + rank() OVER (ORDER BY volume_change DESC NULLS LAST)) / 4 AS score
  FROM sectors
)
SELECT *, CAST(rank() OVER (ORDER BY score) AS INTEGER) AS rank FROM scored

-- Buying the tenth of the tickers that rose most over 20 dates, every 5 dates, against holding all.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{candles}}
{{sessions}}
days AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS n FROM (SELECT DISTINCT trade_date FROM priced)
),
closes AS (
  SELECT ticker, n, trade_date, arg_max(close, time_stamp) AS close
  FROM priced JOIN days USING (trade_date) GROUP BY ticker, n, trade_date
),
last_known AS (
  SELECT b.ticker, b.n, arg_max(l.close, l.n) AS close
  FROM closes b JOIN closes l ON l.ticker = b.ticker AND l.n BETWEEN b.n AND b.n + 5 GROUP BY b.ticker, b.n
),
eligible AS (
  SELECT b.ticker, b.n, b.trade_date AS buy_date, x.trade_date AS exit_date, b.close / e.close AS momentum,
         l.close / b.close - 1 AS gain
  FROM closes b
  JOIN closes e ON e.ticker = b.ticker AND e.n = b.n - 20
  JOIN last_known l ON l.ticker = b.ticker AND l.n = b.n
  JOIN days x ON x.n = b.n + 5
  WHERE (b.n - 20) % 5 = 0
),
ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY n) AS turn,
         row_number() OVER (PARTITION BY n ORDER BY momentum DESC, ticker) <= ceil(count(*) OVER (PARTITION BY n) / 10) AS picked
  FROM eligible
),
results AS (
  SELECT r.buy_date, r.exit_date, count(*) AS eligible, count(*) FILTER (r.picked) AS picks,
         avg(r.gain) FILTER (r.picked)
           - 0.001::DOUBLE * avg(CASE WHEN p.picked THEN 0 ELSE 1 END) FILTER (r.picked) AS portfolio_return,
         avg(r.gain) AS market_return
  FROM ranked r LEFT JOIN ranked p ON p.ticker = r.ticker AND p.turn = r.turn - 1
  GROUP BY r.buy_date, r.exit_date
)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY buy_date) AS portfolio_value,
       product(1 + market_return) OVER (ORDER BY buy_date) AS market_value
FROM results

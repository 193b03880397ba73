-- How each company pull differs from the pull before it, per ticker.
WITH RECURSIVE {{landing}}
pulled AS (
  SELECT *, strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS batch_date
  FROM cl
),
firsts AS (
  SELECT batch_date, ticker, first(name ORDER BY src_file, src_pos) AS name,
         bool_or(coalesce(NOT isDelisted, false)) AS listed
  FROM pulled WHERE ticker IS NOT NULL AND batch_date IS NOT NULL GROUP BY batch_date, ticker
),
pulls AS (
  SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS previous_pull,
         lead(batch_date) OVER (ORDER BY batch_date) AS next_pull
  FROM (SELECT DISTINCT batch_date FROM pulled WHERE batch_date IS NOT NULL)
),
seen AS (
  SELECT f.*, p.previous_pull, p.next_pull,
         lag(f.batch_date) OVER w AS prev_seen, lag(f.name) OVER w AS prev_name,
         lag(f.listed) OVER w AS prev_listed, lead(f.batch_date) OVER w AS next_seen,
         coalesce(lag(f.batch_date) OVER w = p.previous_pull, false) AS continued
  FROM firsts f JOIN pulls p ON p.batch_date = f.batch_date
  WINDOW w AS (PARTITION BY f.ticker ORDER BY f.batch_date)
)
SELECT batch_date, ticker, 'appeared' AS change, CAST(NULL AS VARCHAR) AS old_name, name AS new_name
FROM seen WHERE previous_pull IS NOT NULL AND NOT continued
UNION ALL SELECT batch_date, ticker, 'renamed', prev_name, name FROM seen WHERE continued AND prev_name IS DISTINCT FROM name
UNION ALL SELECT batch_date, ticker, 'delisted', prev_name, name FROM seen WHERE continued AND prev_listed AND NOT listed
UNION ALL SELECT batch_date, ticker, 'relisted', prev_name, name FROM seen WHERE continued AND NOT prev_listed AND listed
UNION ALL SELECT next_pull, ticker, 'vanished', name, CAST(NULL AS VARCHAR) FROM seen
WHERE next_pull IS NOT NULL AND (next_seen IS NULL OR next_seen <> next_pull)

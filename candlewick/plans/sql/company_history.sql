-- One version per ticker and span of successive pulls with equal details.
WITH RECURSIVE {{landing}}
pulled AS (
  SELECT *, strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS pull,
         CASE WHEN regexp_full_match(sic, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(sic) AS INTEGER) END AS sic_code
  FROM cl
),
pulls AS (
  SELECT pull, row_number() OVER (ORDER BY pull) AS number, lead(pull) OVER (ORDER BY pull) AS next_pull
  FROM (SELECT DISTINCT pull FROM pulled WHERE pull IS NOT NULL)
),
counted AS (
  SELECT *, struct_pack(a := name, b := isDelisted, c := category, d := exchange, e := sector, f := industry,
                        g := sic_code, h := location) AS details
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, pull ORDER BY isDelisted, landed_at, src_file, src_pos) AS k
    FROM pulled
    WHERE NOT regexp_full_match(name, '{{BLANK}}') AND NOT regexp_full_match(ticker, '{{BLANK}}')
      AND NOT regexp_full_match(category, '{{BLANK}}') AND NOT regexp_full_match(sector, '{{BLANK}}')
      AND NOT regexp_full_match(industry, '{{BLANK}}') AND NOT regexp_full_match(location, '{{BLANK}}')
      AND sic_code IS NOT NULL AND isDelisted IS NOT NULL AND exchange IN ('NYSE', 'NASDAQ') AND currency = 'USD'
  ) JOIN pulls USING (pull) WHERE k = 1
),
marked AS (
  SELECT *, CASE WHEN lag(number) OVER w = number - 1 AND lag(details) OVER w = details THEN 0 ELSE 1 END AS starts
  FROM counted WINDOW w AS (PARTITION BY ticker ORDER BY pull)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY ticker ORDER BY pull) AS run FROM marked)
SELECT ticker, min(pull) AS valid_from, arg_max_null(next_pull, pull) AS valid_to, any_value(name) AS name,
       any_value(isDelisted) AS is_delisted, any_value(category) AS category, any_value(exchange) AS exchange,
       any_value(sector) AS sector, any_value(industry) AS industry, any_value(sic_code) AS sic_code,
       any_value(location) AS location
FROM runs GROUP BY ticker, run

-- Landing records counted once each, with the batch date of their landed file.
mh AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, src_pos) AS k FROM market_hours
  ) WHERE k = 1
),
cl AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, src_pos) AS k FROM company_listings
  ) WHERE k = 1
),

-- The five master tables of loading every market crawl and company pull at once.
region_rows AS (
  SELECT landed_at, src_file, src_pos, region, local_open, local_close FROM mh
  WHERE NOT regexp_full_match(coalesce(region, ''), '{{BLANK}}')
    AND NOT regexp_full_match(coalesce(local_open, ''), '{{BLANK}}')
    AND NOT regexp_full_match(coalesce(local_close, ''), '{{BLANK}}')
),
regions AS (
  SELECT row_number() OVER (ORDER BY landed_at, src_file, src_pos) AS region_id,
         region AS region_name, local_open AS region_local_open, local_close AS region_local_close
  FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY landed_at, src_file, src_pos) AS k
        FROM region_rows) WHERE k = 1
),
exchange_lists AS (
  SELECT landed_at, src_file, src_pos, region, string_split(primary_exchanges, ', ') AS names FROM mh
  WHERE NOT regexp_full_match(coalesce(region, ''), '{{BLANK}}')
    AND NOT regexp_full_match(coalesce(primary_exchanges, ''), '{{BLANK}}')
),
exchange_pieces AS (
  SELECT l.landed_at, l.src_file, l.src_pos, t.i AS list_pos, l.names[t.i + 1] AS exchange_name, r.region_id
  FROM exchange_lists l, range(0, len(l.names)) t(i), regions r
  WHERE r.region_name = l.region
),
exchanges AS (
  SELECT row_number() OVER (ORDER BY landed_at, src_file, src_pos, list_pos) AS exchange_id,
         exchange_name, region_id AS exchange_region_id
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange_name ORDER BY landed_at, src_file, src_pos, list_pos) AS k
        FROM exchange_pieces) WHERE k = 1
),
industry_rows AS (
  SELECT landed_at, src_file, src_pos, industry, sector FROM cl
  WHERE NOT regexp_full_match(coalesce(industry, ''), '{{BLANK}}')
    AND NOT regexp_full_match(coalesce(sector, ''), '{{BLANK}}')
),
industries AS (
  SELECT row_number() OVER (ORDER BY landed_at, src_file, src_pos) AS industry_id,
         industry AS industry_name, sector AS industry_sector
  FROM (SELECT *, row_number() OVER (PARTITION BY industry, sector ORDER BY landed_at, src_file, src_pos) AS k
        FROM industry_rows) WHERE k = 1
),
cl_typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(sic, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(sic) AS INTEGER) END AS sic_code,
         strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS batch_date
  FROM cl
),
sic_edges AS (
  SELECT sic_code, sicIndustry, sicSector,
         row_number() OVER (ORDER BY landed_at, src_file, src_pos) AS rn
  FROM (SELECT *, row_number() OVER (PARTITION BY sic_code, sicIndustry, sicSector ORDER BY landed_at, src_file, src_pos) AS k
        FROM cl_typed
        WHERE sic_code IS NOT NULL
          AND NOT regexp_full_match(coalesce(sicIndustry, ''), '{{BLANK}}')
          AND NOT regexp_full_match(coalesce(sicSector, ''), '{{BLANK}}')) WHERE k = 1
),
sic_walk(rn, codes, labels, kept) AS (
  SELECT 0::BIGINT, []::INTEGER[], []::VARCHAR[], []::BIGINT[]
  UNION ALL
  SELECT e.rn,
         CASE WHEN list_contains(w.codes, e.sic_code) OR list_contains(w.labels, e.sicIndustry || chr(0) || e.sicSector)
              THEN w.codes ELSE list_append(w.codes, e.sic_code) END,
         CASE WHEN list_contains(w.codes, e.sic_code) OR list_contains(w.labels, e.sicIndustry || chr(0) || e.sicSector)
              THEN w.labels ELSE list_append(w.labels, e.sicIndustry || chr(0) || e.sicSector) END,
         CASE WHEN list_contains(w.codes, e.sic_code) OR list_contains(w.labels, e.sicIndustry || chr(0) || e.sicSector)
              THEN w.kept ELSE list_append(w.kept, e.rn) END
  FROM sic_walk w JOIN sic_edges e ON e.rn = w.rn + 1
),
sicindustries AS (
  SELECT sic_code AS sic_id, sicIndustry AS sic_industry, sicSector AS sic_sector FROM sic_edges
  WHERE list_contains((SELECT kept FROM sic_walk ORDER BY rn DESC LIMIT 1), rn)
),
company_rows AS (
  SELECT c.*, e.exchange_id, i.industry_id FROM cl_typed c
  JOIN exchanges e ON e.exchange_name = c.exchange
  JOIN industries i ON i.industry_name = c.industry AND i.industry_sector = c.sector
  WHERE NOT regexp_full_match(coalesce(name, ''), '{{BLANK}}')
    AND NOT regexp_full_match(coalesce(ticker, ''), '{{BLANK}}')
    AND NOT regexp_full_match(coalesce(exchange, ''), '{{BLANK}}')
    AND NOT regexp_full_match(coalesce(category, ''), '{{BLANK}}')
    AND NOT regexp_full_match(coalesce(currency, ''), '{{BLANK}}')
    AND isDelisted IS NOT NULL
    AND NOT regexp_full_match(coalesce(sector, ''), '{{BLANK}}')
    AND NOT regexp_full_match(coalesce(industry, ''), '{{BLANK}}')
    AND sic_code IS NOT NULL
    AND NOT regexp_full_match(coalesce(location, ''), '{{BLANK}}')
    AND exchange IN ('NYSE', 'NASDAQ') AND currency = 'USD'
),
tagged_companies AS (
  SELECT *,
         CASE WHEN sic_code NOT IN (SELECT sic_id FROM sicindustries) THEN 'unknown_sic'
              WHEN length(name) > 255 OR length(category) > 255 OR length(location) > 255
                   OR length(ticker) > 10 OR length(currency) > 10 THEN 'too_long' END AS reason
  FROM company_rows
),
companies AS (
  SELECT row_number() OVER (ORDER BY landed_at, src_file, src_pos) AS company_id,
         exchange_id AS company_exchange_id, industry_id AS company_industry_id, sic_code AS company_sic_id,
         name AS company_name, ticker AS company_ticket, isDelisted AS company_is_delisted,
         category AS company_category, currency AS company_currency, location AS company_location,
         batch_date
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, isDelisted ORDER BY landed_at, src_file, src_pos) AS k
        FROM tagged_companies WHERE reason IS NULL) WHERE k = 1
),

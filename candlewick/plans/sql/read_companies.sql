-- Company records of every pull, one row per record.
WITH RECURSIVE {{landing}} done AS (SELECT 1)
SELECT src_file, src_pos, strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS batch_date, name, ticker, exchange, category, currency,
       isDelisted AS is_delisted, sector, industry, sicSector AS sic_sector, sicIndustry AS sic_industry,
       CASE WHEN regexp_full_match(sic, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(sic) AS INTEGER) END AS sic_code,
       location
FROM cl

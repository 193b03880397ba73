-- Market-status records with the exchange list split on comma-space.
WITH RECURSIVE {{landing}} done AS (SELECT 1)
SELECT src_file, src_pos, strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS batch_date, market_type, region,
       string_split(primary_exchanges, ', ') AS exchanges, local_open, local_close, current_status, notes
FROM mh

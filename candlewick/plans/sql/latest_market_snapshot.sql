-- Records of the most recently landed market crawl file.
WITH RECURSIVE {{landing}} latest AS (SELECT src_file FROM mh ORDER BY landed_at DESC, src_file DESC LIMIT 1)
SELECT src_file, src_pos, market_type, region, primary_exchanges, local_open, local_close, current_status, notes
FROM mh WHERE src_file IN (SELECT src_file FROM latest)

-- News records through window choice and validation into dim_news, dim_topics and the two facts.
news_records AS (
  SELECT * EXCLUDE (k),
         strptime(regexp_extract(src_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*/[^/]*$', 1), '%Y_%m_%d')::DATE AS batch_date,
         regexp_extract(src_file, '^(.*)/[^/]*$', 1) AS crawl,
         CASE WHEN suffix(time_from, 'T0000') AND suffix(time_to, 'T2359') THEN 'full'
              WHEN suffix(time_from, 'T0000') AND suffix(time_to, 'T1200') THEN 'am'
              WHEN suffix(time_from, 'T1201') AND suffix(time_to, 'T2359') THEN 'pm' END AS request_window,
         CASE WHEN regexp_full_match(time_published, '[0-9]{8}T[0-9]{6}')
              THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END AS published_at
  FROM (SELECT *, row_number() OVER (PARTITION BY src_file, src_pos) AS k FROM news_feed) WHERE k = 1
),
news_sized AS (
  SELECT *, count(*) OVER (PARTITION BY src_file) AS file_records FROM news_records
),
news_decided AS (
  SELECT *, max(CASE WHEN request_window = 'full' THEN file_records END) OVER (PARTITION BY crawl) AS crawl_full
  FROM news_sized
),
selected_news AS (
  SELECT *, coalesce(request_window IN ('am', 'pm') AND file_records >= 1000, false) AS cap_reached,
         CASE WHEN published_at IS NULL THEN 'bad_time_published'
              WHEN regexp_full_match(coalesce(title, ''), '{{BLANK}}') THEN 'null_title'
              WHEN regexp_full_match(coalesce(url, ''), '{{BLANK}}') THEN 'null_url' END AS reason
  FROM news_decided
  WHERE CASE WHEN crawl_full IS NULL THEN true
             WHEN crawl_full < 1000 THEN coalesce(request_window = 'full', false)
             ELSE coalesce(request_window IN ('am', 'pm'), false) END
),
accepted_news AS (SELECT * FROM selected_news WHERE reason IS NULL),
news_file_offsets AS (
  SELECT batch_date, src_file,
         coalesce(sum(span) OVER (PARTITION BY batch_date ORDER BY src_file
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS file_offset
  FROM (SELECT batch_date, src_file, max(src_pos) + 1 AS span FROM news_records GROUP BY batch_date, src_file)
),
news AS (
  SELECT (a.batch_date - DATE '1970-01-01')::BIGINT * 100000000000000
           + o.file_offset + a.src_pos AS news_id,
         (year(a.batch_date) * 10000 + month(a.batch_date) * 100 + day(a.batch_date))::BIGINT AS time_id,
         a.*
  FROM accepted_news a JOIN news_file_offsets o ON o.batch_date = a.batch_date AND o.src_file = a.src_file
),
topic_entries AS (
  SELECT n.news_id, n.landed_at, n.src_file, n.src_pos, n.batch_date, n.published_at, n.overall_sentiment_score,
         t.i AS topic_pos, n.topics[t.i + 1].topic AS topic_name,
         CASE WHEN regexp_full_match(n.topics[t.i + 1].relevance_score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(n.topics[t.i + 1].relevance_score) AS DOUBLE) END AS relevance_score
  FROM news n, range(0, coalesce(len(n.topics), 0)) t(i)
),
dim_topics AS (
  SELECT row_number() OVER (ORDER BY landed_at, src_file, src_pos, topic_pos) AS topic_id, topic_name
  FROM (SELECT *, row_number() OVER (PARTITION BY topic_name ORDER BY landed_at, src_file, src_pos, topic_pos) AS k
        FROM topic_entries WHERE topic_name IS NOT NULL) WHERE k = 1
),
fact_news_topics AS (
  SELECT e.news_id, e.src_file, e.src_pos, d.topic_id, e.topic_name, e.relevance_score,
         e.batch_date, e.published_at, e.overall_sentiment_score
  FROM topic_entries e JOIN dim_topics d ON d.topic_name = e.topic_name
  WHERE e.relevance_score IS NOT NULL
),
mention_entries AS (
  SELECT n.news_id, n.src_file, n.src_pos, n.published_at,
         n.ticker_sentiment[t.i + 1].ticker AS ticker,
         CASE WHEN regexp_full_match(n.ticker_sentiment[t.i + 1].relevance_score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(n.ticker_sentiment[t.i + 1].relevance_score) AS DOUBLE) END AS relevance_score,
         CASE WHEN regexp_full_match(n.ticker_sentiment[t.i + 1].ticker_sentiment_score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(n.ticker_sentiment[t.i + 1].ticker_sentiment_score) AS DOUBLE) END AS ticker_sentiment_score,
         n.ticker_sentiment[t.i + 1].ticker_sentiment_label AS ticker_sentiment_label
  FROM news n, range(0, coalesce(len(n.ticker_sentiment), 0)) t(i)
),
fact_news_companies AS (
  SELECT m.news_id, m.src_file, m.src_pos, m.ticker, c.company_id, m.relevance_score,
         m.ticker_sentiment_score, m.ticker_sentiment_label, m.published_at
  FROM mention_entries m JOIN current_companies c ON c.company_ticket = m.ticker
  WHERE m.relevance_score IS NOT NULL AND m.ticker_sentiment_score IS NOT NULL AND m.ticker_sentiment_label IS NOT NULL
),

-- Titles carried by more than one loaded article record.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}}
done AS (SELECT 1)
SELECT title, count(*) AS records, count(DISTINCT source) AS sources, count(DISTINCT batch_date) AS batch_dates,
       min(batch_date) AS first_date, max(batch_date) AS last_date
FROM news GROUP BY title HAVING count(*) > 1

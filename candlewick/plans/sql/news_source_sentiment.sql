-- Per source: articles, mean overall sentiment and the count of each sentiment label.
WITH RECURSIVE {{landing}}
{{master}}
{{dim_companies}}
{{news}}
done AS (SELECT 1)
SELECT source, count(*) AS articles, avg(overall_sentiment_score) AS mean_score,
       count(*) FILTER (WHERE overall_sentiment_label = 'Bearish') AS bearish,
       count(*) FILTER (WHERE overall_sentiment_label = 'Somewhat-Bearish') AS somewhat_bearish,
       count(*) FILTER (WHERE overall_sentiment_label = 'Neutral') AS neutral,
       count(*) FILTER (WHERE overall_sentiment_label = 'Somewhat-Bullish') AS somewhat_bullish,
       count(*) FILTER (WHERE overall_sentiment_label = 'Bullish') AS bullish
FROM news GROUP BY source

SELECT item, count(*) AS mentions, count(DISTINCT entity) AS venues, avg(sentiment_score) AS avg_sentiment,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_count
FROM (SELECT unnest(items) AS item, entity, sentiment_score, sentiment_label FROM mentions)
GROUP BY item

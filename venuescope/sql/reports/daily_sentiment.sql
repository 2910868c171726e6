SELECT CAST(created_at AS DATE) AS date, entity, count(*) AS mention_count, avg(sentiment_score) AS avg_sentiment,
       avg(coalesce(sentiment_confidence, 0.0)) AS avg_confidence,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_count
FROM mentions WHERE created_at IS NOT NULL GROUP BY 1, 2

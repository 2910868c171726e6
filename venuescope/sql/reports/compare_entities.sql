SELECT entity, count(*) AS mention_count, avg(sentiment_score) AS avg_sentiment,
       avg(coalesce(sentiment_confidence, 0.0)) AS avg_confidence,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_count
FROM mentions
WHERE entity IN ('Harbourlight Taproom', 'The Wren', 'Spot 42', 'Über Keller')
  AND created_at BETWEEN TIMESTAMP '2026-06-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
GROUP BY entity

WITH stats AS (
  SELECT entity, count(*) AS mention_count, avg(sentiment_score) AS avg_sentiment,
         avg(coalesce(sentiment_confidence, 0.0)) AS avg_confidence FROM mentions GROUP BY entity)
SELECT row_number() OVER (ORDER BY mention_count DESC, entity) AS position, entity, mention_count,
       avg_sentiment, avg_confidence,
       CASE WHEN avg_sentiment IS NULL THEN 'Unknown' WHEN avg_sentiment > 0.1 THEN 'Positive'
            WHEN avg_sentiment < -0.1 THEN 'Negative' ELSE 'Neutral' END AS display
FROM stats

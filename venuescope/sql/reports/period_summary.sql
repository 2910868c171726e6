WITH p AS (SELECT * FROM mentions WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'),
src AS (SELECT * FROM p UNION ALL SELECT * FROM mentions WHERE NOT EXISTS (SELECT 1 FROM p)),
agg AS (SELECT count(DISTINCT entity) AS unique_entities, count(*) AS total_mentions,
               avg(sentiment_score) AS avg_sentiment, avg(sentiment_confidence) AS avg_confidence FROM src)
SELECT unique_entities, total_mentions, avg_sentiment,
       CASE WHEN avg_sentiment > 0.1 THEN 'positive' WHEN avg_sentiment < -0.1 THEN 'negative' ELSE 'neutral' END
         AS avg_label,
       avg_confidence, NOT EXISTS (SELECT 1 FROM p) AS fallback
FROM agg

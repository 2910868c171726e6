SELECT post_id, entity, post_title, coalesce(post_text, '') AS post_text, created_at, sentiment_score,
       coalesce(sentiment_confidence, 0.0) AS sentiment_confidence, sentiment_label,
       coalesce(items, []) AS items, url, coalesce(is_comment, false) AS is_comment
FROM mentions
WHERE entity = 'Harbourlight Taproom' AND sentiment_label = 'negative'
  AND created_at BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59.999999'

SELECT post_id, entity, post_title, coalesce(post_text, '') AS post_text, created_at, sentiment_score,
       coalesce(sentiment_confidence, 0.0) AS sentiment_confidence, sentiment_label,
       coalesce(items, []) AS items, url, coalesce(is_comment, false) AS is_comment
FROM mentions ORDER BY created_at DESC NULLS LAST, post_id, entity LIMIT 50 OFFSET 50

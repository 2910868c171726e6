WITH {flatten},
attached AS (SELECT l.* FROM latest l JOIN threads t ON l.post_id = t.id)
SELECT t.id AS post_id,
       coalesce(list({'id': a.id, 'body': a.body, 'created_utc': a.created_utc, 'score': a.score}
                     ORDER BY a.created_utc ASC NULLS FIRST, a.id, a.body, a.score)
                FILTER (WHERE a.id IS NOT NULL), []) AS comments
FROM threads t LEFT JOIN attached a ON a.post_id = t.id
GROUP BY t.id

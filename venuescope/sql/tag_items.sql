WITH {flatten},
terms AS (SELECT DISTINCT term FROM term_lists WHERE list IN ('food', 'drink') AND term IS NOT NULL)
SELECT n.text_id,
       coalesce(list_sort(list(DISTINCT t.term) FILTER (WHERE t.term IS NOT NULL)), []) AS items
FROM normed n LEFT JOIN terms t ON contains(n.norm, t.term)
GROUP BY n.text_id

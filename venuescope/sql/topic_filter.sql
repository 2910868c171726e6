WITH topics AS (SELECT DISTINCT term FROM term_lists WHERE list = 'topic' AND term IS NOT NULL)
SELECT p.* FROM posts p
WHERE EXISTS (SELECT 1 FROM topics t
              WHERE contains(lower(coalesce(p.title, '') || ' ' || coalesce(p.selftext, '')), t.term))

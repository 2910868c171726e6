WITH topics AS (SELECT DISTINCT term FROM term_lists WHERE list = 'topic' AND term IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listing ORDER BY listing_rank ASC NULLS LAST, id,
                                fetched_at DESC NULLS LAST) AS pos
  FROM posts WHERE listing IN ('hot', 'new', 'top')),
top AS (SELECT * FROM ranked WHERE pos <= 333),
topical AS (
  SELECT * FROM top p WHERE EXISTS (SELECT 1 FROM topics t
    WHERE contains(lower(coalesce(p.title, '') || ' ' || coalesce(p.selftext, '')), t.term))),
chosen AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
           CASE listing WHEN 'hot' THEN 1 WHEN 'new' THEN 2 ELSE 3 END, listing_rank ASC NULLS LAST) AS k
  FROM topical)
SELECT id, listing, listing_rank FROM chosen WHERE k = 1

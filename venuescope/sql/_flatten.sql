ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST,
         coalesce(len(comments), 0) DESC, score DESC NULLS LAST, selftext DESC NULLS LAST) AS rn
  FROM posts),
threads AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
nested AS (SELECT id AS post_id, unnest(comments) AS c, fetched_at FROM threads),
cands AS (
  SELECT post_id, c.id AS id, c.body AS body, c.created_utc AS created_utc, c.score AS score, fetched_at
  FROM nested WHERE c IS NOT NULL AND c.id IS NOT NULL
  UNION ALL
  SELECT post_id, id, body, created_utc, score, fetched_at FROM replies WHERE id IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, post_id,
           body DESC NULLS LAST, created_utc DESC NULLS LAST, score DESC NULLS LAST) AS rn
    FROM cands) WHERE rn = 1),
texts AS (
  SELECT id AS text_id, id AS thread_id, false AS is_comment, title,
         coalesce(title, '') || ' ' || coalesce(selftext, '') AS text,
         CASE WHEN created_utc IS NULL OR isnan(created_utc) OR isinf(created_utc) THEN NULL
              ELSE make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) END AS created_at,
         url
  FROM threads
  UNION ALL
  SELECT l.id, t.id, true, 'Comment on: ' || t.title, l.body,
         CASE WHEN l.created_utc IS NULL OR isnan(l.created_utc) OR isinf(l.created_utc) THEN NULL
              ELSE make_timestamp(CAST(round(l.created_utc * 1000000) AS BIGINT)) END,
         t.url
  FROM latest l JOIN threads t ON l.post_id = t.id),
normed AS (
  -- Full Unicode lower case: capital dotted I becomes i and a combining dot.
  SELECT *, trim(regexp_replace(lower(replace(coalesce(text, ''), 'İ', 'i̇')), '[^\p{L}\p{N}_]+', ' ', 'g')) AS norm FROM texts),
keys AS (
  SELECT entity, norm_name,
         CASE WHEN length(split_part(norm_name, ' ', 1)) > 3 THEN split_part(norm_name, ' ', 1)
              ELSE split_part(norm_name, ' ', -1) END AS key
  FROM (SELECT entity, trim(regexp_replace(lower(replace(entity, 'İ', 'i̇')), '[^\p{L}\p{N}_]+', ' ', 'g')) AS norm_name
        FROM gazetteer WHERE entity IS NOT NULL))

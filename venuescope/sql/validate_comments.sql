WITH elems AS (
  SELECT 'nested' AS source, id AS post_id, unnest(comments) AS c, fetched_at FROM posts),
rows AS (
  SELECT source, post_id, c.id AS id, c.body AS body, c.created_utc AS created_utc, fetched_at, c IS NULL AS missing
  FROM elems
  UNION ALL
  SELECT 'reply', post_id, id, body, created_utc, fetched_at, false FROM replies)
SELECT source, post_id, id, fetched_at,
  list_filter([
    CASE WHEN missing OR id IS NULL OR NOT regexp_full_match(id, '[a-z0-9]{1,10}') THEN 'bad_id' END,
    CASE WHEN missing OR body IS NULL OR length(body) < 1 OR length(body) > 10000
              OR lower(regexp_replace(body, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) IN ('[deleted]', '[removed]', '')
         THEN 'bad_body' END,
    CASE WHEN missing OR created_utc IS NULL OR isnan(created_utc) OR created_utc <= 0 THEN 'bad_time' END],
    lambda x: x IS NOT NULL) AS errors
FROM rows

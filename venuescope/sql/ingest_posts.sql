SELECT *,
  list_filter([
    CASE WHEN id IS NULL OR regexp_replace(id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = '' THEN 'missing_id' END,
    CASE WHEN created_utc IS NULL OR isnan(created_utc) OR isinf(created_utc) THEN 'bad_created' END,
    CASE WHEN coalesce(list_bool_or(list_transform(comments, lambda c: c IS NULL OR c.id IS NULL)), false)
         THEN 'bad_comment' END], lambda x: x IS NOT NULL) AS ingest_errors
FROM posts

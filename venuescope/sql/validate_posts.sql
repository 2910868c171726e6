WITH checked AS (
  SELECT *,
    list_filter([
      CASE WHEN id IS NULL OR NOT regexp_full_match(id, '[a-z0-9]{1,10}') THEN 'bad_id' END,
      CASE WHEN title IS NULL OR length(title) < 1 OR length(title) > 500 THEN 'bad_title' END,
      CASE WHEN length(coalesce(selftext, '')) > 40000 THEN 'bad_body' END,
      CASE WHEN created_utc IS NULL OR isnan(created_utc) OR created_utc < 1119484800
                OR created_utc > 1782864000 THEN 'bad_time' END,
      CASE WHEN url IS NULL OR NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')) THEN 'bad_url' END,
      CASE WHEN coalesce(list_bool_or(list_transform(comments, lambda c:
             c IS NULL OR c.id IS NULL OR NOT regexp_full_match(c.id, '[a-z0-9]{1,10}')
             OR c.body IS NULL OR length(c.body) < 1 OR length(c.body) > 10000
             OR lower(regexp_replace(c.body, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) IN ('[deleted]', '[removed]', '')
             OR c.created_utc IS NULL OR isnan(c.created_utc) OR c.created_utc <= 0)), false)
           THEN 'bad_comment' END], lambda x: x IS NOT NULL) AS errors
  FROM posts)
SELECT * FROM checked

WITH {flatten},
rel AS (SELECT DISTINCT term FROM term_lists WHERE list = 'relevance'),
names AS (SELECT DISTINCT lower(entity) AS name FROM gazetteer WHERE entity IS NOT NULL),
kw AS (
  SELECT t.text_id, count(r.term) AS keywords
  FROM texts t LEFT JOIN rel r ON contains(lower(coalesce(t.text, '')), r.term) GROUP BY t.text_id),
nm AS (
  SELECT t.text_id, count(n.name) AS names
  FROM texts t LEFT JOIN names n ON contains(lower(coalesce(t.text, '')), n.name) GROUP BY t.text_id),
wc AS (
  SELECT text_id,
         len(regexp_extract_all(coalesce(text, ''), '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+')) AS words
  FROM texts)
SELECT wc.text_id, CAST(words AS BIGINT) AS words, CAST(keywords AS BIGINT) AS keywords, CAST(names AS BIGINT) AS names,
       CASE WHEN words = 0 THEN 0.0 ELSE least(1.0, (keywords + 2 * names) / words) END AS relevance
FROM wc JOIN kw USING (text_id) JOIN nm USING (text_id)

WITH {flatten},
spam AS (SELECT DISTINCT term FROM term_lists WHERE list = 'spam'),
rel AS (SELECT DISTINCT term FROM term_lists WHERE list = 'relevance'),
names AS (SELECT DISTINCT lower(entity) AS name FROM gazetteer WHERE entity IS NOT NULL),
f AS (
  SELECT t.text_id, coalesce(length(t.text), 0) AS n,
         (SELECT count(*) FROM spam s WHERE contains(lower(coalesce(t.text, '')), s.term)) AS spam_hits,
         length(regexp_replace(coalesce(t.text, ''), '[^\p{Lu}]', '', 'g')) AS uppers,
         (SELECT count(*) FROM rel r WHERE contains(lower(coalesce(t.text, '')), r.term)) AS keywords,
         (SELECT count(*) FROM names m WHERE contains(lower(coalesce(t.text, '')), m.name)) AS names,
         len(regexp_extract_all(coalesce(t.text, ''), '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+')) AS words
  FROM texts t),
g AS (
  SELECT text_id,
         CASE WHEN words = 0 THEN 0.0 ELSE least(1.0, (keywords + 2 * names) / words) END AS relevance,
         CASE WHEN n < 10 OR n > 10000 THEN 'length'
              WHEN spam_hits >= 2 OR (n > 10 AND uppers / n > 0.5) THEN 'spam'
              WHEN (CASE WHEN words = 0 THEN 0.0 ELSE least(1.0, (keywords + 2 * names) / words) END) < 0.1
                THEN 'relevance'
              ELSE '' END AS reason
  FROM f)
SELECT text_id, reason = '' AS passes, reason, relevance FROM g

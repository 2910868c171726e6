WITH {flatten},
spam AS (SELECT DISTINCT term FROM term_lists WHERE list = 'spam'),
hits AS (
  SELECT t.text_id, count(s.term) AS spam_hits
  FROM texts t LEFT JOIN spam s ON contains(lower(coalesce(t.text, '')), s.term)
  GROUP BY t.text_id),
caps AS (
  SELECT text_id, length(coalesce(text, '')) AS n,
         length(regexp_replace(coalesce(text, ''), '[^\p{Lu}]', '', 'g')) AS uppers
  FROM texts)
SELECT h.text_id, h.spam_hits,
       CASE WHEN c.n = 0 THEN 0.0 ELSE c.uppers / c.n END AS upper_share,
       h.spam_hits >= 2 OR (c.n > 10 AND CASE WHEN c.n = 0 THEN 0.0 ELSE c.uppers / c.n END > 0.5) AS is_spam
FROM hits h JOIN caps c USING (text_id)

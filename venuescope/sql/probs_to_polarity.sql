WITH valid AS (
  SELECT text_id, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label FROM annotations
  WHERE lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('negative', 'neutral', 'positive')),
shares AS (
  SELECT text_id,
         count(*) FILTER (WHERE label = 'negative') / count(*) AS p_negative,
         count(*) FILTER (WHERE label = 'neutral') / count(*) AS p_neutral,
         count(*) FILTER (WHERE label = 'positive') / count(*) AS p_positive
  FROM valid GROUP BY text_id)
SELECT *, greatest(-1.0, least(1.0, (p_positive - p_negative) * (1 - p_neutral))) AS polarity FROM shares

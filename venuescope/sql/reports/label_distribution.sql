WITH per AS (
  SELECT sentiment_label AS label, count(*) AS mentions FROM mentions
  WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' GROUP BY 1)
SELECT label, mentions, round(CAST(mentions AS DECIMAL(38, 10)) * 100 / sum(mentions) OVER (), 1)::DOUBLE AS pct
FROM per

WITH counts AS (
  SELECT item, count(*) AS count FROM (SELECT unnest(items) AS item FROM mentions
  WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00') GROUP BY item)
SELECT row_number() OVER (ORDER BY count DESC, item) AS rank, item, count
FROM counts ORDER BY count DESC, item LIMIT 20

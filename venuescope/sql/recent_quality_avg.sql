WITH runs AS (
  SELECT DISTINCT * FROM quality_runs
  WHERE processing_date >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY)
SELECT avg(data_quality_score) AS avg_quality, count(*) AS runs FROM runs

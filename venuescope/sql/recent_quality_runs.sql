WITH runs AS (SELECT DISTINCT * FROM quality_runs)
SELECT row_number() OVER (ORDER BY processing_date DESC NULLS LAST, run_id) AS rank, *
FROM runs ORDER BY processing_date DESC NULLS LAST, run_id LIMIT 10

SELECT * FROM snapshots ORDER BY analysis_date DESC NULLS LAST, created_at DESC NULLS LAST LIMIT 1

SELECT DISTINCT run_id,
       CASE WHEN total_posts_processed = 0 THEN NULL ELSE 100.0 * valid_posts / total_posts_processed END AS valid_pct,
       CASE WHEN data_quality_score >= 0.8 THEN 'success' WHEN data_quality_score >= 0.6 THEN 'warning'
            ELSE 'error' END AS band
FROM quality_runs

SELECT DISTINCT run_id,
       CASE WHEN total_posts_processed = 0 THEN 0.0
            ELSE 0.7 * valid_posts / total_posts_processed + 0.3 * coalesce(average_confidence, 0.0) END AS score
FROM quality_runs

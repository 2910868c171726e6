WITH runs AS (SELECT DISTINCT * FROM quality_runs)
SELECT count(*) AS runs, sum(total_posts_processed) AS posts_processed, sum(mentions_found) AS mentions_found,
       avg(data_quality_score) AS avg_quality, avg(average_confidence) AS avg_confidence
FROM runs

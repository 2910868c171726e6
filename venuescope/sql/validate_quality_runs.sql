SELECT run_id, processing_date,
       list_filter([
         CASE WHEN least(total_posts_processed, valid_posts, invalid_posts, spam_filtered,
                         duplicates_filtered, mentions_found, unique_entities) < 0 THEN 'negative_count' END,
         CASE WHEN valid_posts > total_posts_processed THEN 'valid_exceeds_total' END,
         CASE WHEN invalid_posts > total_posts_processed THEN 'invalid_exceeds_total' END,
         CASE WHEN average_confidence IS NOT NULL
                   AND (isnan(average_confidence) OR average_confidence < 0 OR average_confidence > 1)
              THEN 'bad_confidence' END], lambda x: x IS NOT NULL) AS errors
FROM quality_runs

WITH stats AS (
  SELECT entity, count(*) AS mentions, avg(sentiment_score) AS avg_sentiment,
         avg(sentiment_confidence) AS avg_confidence FROM mentions GROUP BY entity),
items AS (
  SELECT entity, list_sort(list(DISTINCT item)) AS all_items
  FROM (SELECT entity, unnest(items) AS item FROM mentions) WHERE item IS NOT NULL GROUP BY entity),
top AS (SELECT * FROM stats ORDER BY mentions DESC, entity LIMIT 15)
SELECT row_number() OVER (ORDER BY mentions DESC, t.entity) AS rank, t.entity, mentions, avg_sentiment,
       avg_confidence,
       CASE WHEN i.all_items IS NULL OR len(i.all_items) = 0 THEN 'N/A'
            ELSE array_to_string(list_transform(i.all_items[1:3],
                 lambda x: CASE WHEN length(x) > 25 THEN substr(x, 1, 22) || '...' ELSE x END), ', ') END AS items
FROM top t LEFT JOIN items i ON t.entity = i.entity

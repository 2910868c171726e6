SELECT l.label, count(m.sentiment_label) AS mentions
FROM (VALUES ('positive'), ('negative'), ('neutral')) AS l(label)
LEFT JOIN mentions m ON m.sentiment_label = l.label
GROUP BY l.label

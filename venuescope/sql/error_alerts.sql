WITH numbered AS (
  SELECT event_id, name, ts, row_number() OVER (PARTITION BY name ORDER BY ts, event_id) AS error_count
  FROM app_log WHERE kind = 'error' AND name IS NOT NULL)
SELECT event_id, name, ts, error_count FROM numbered WHERE error_count >= 10

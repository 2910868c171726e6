WITH timers AS (
  SELECT event_id, run_id, name, ts, kind,
         lag(kind) OVER (PARTITION BY run_id, name ORDER BY ts, event_id) AS prev_kind,
         lag(ts) OVER (PARTITION BY run_id, name ORDER BY ts, event_id) AS prev_ts
  FROM app_log WHERE kind IN ('timer_start', 'timer_end'))
SELECT event_id, run_id, name, ts,
       CASE WHEN prev_kind = 'timer_start' THEN (epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 END AS seconds
FROM timers WHERE kind = 'timer_end'

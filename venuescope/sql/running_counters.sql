SELECT event_id, run_id, name, ts,
       sum(coalesce(value, 0.0)) OVER (PARTITION BY run_id, name ORDER BY ts, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM app_log WHERE kind = 'counter'

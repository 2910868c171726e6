WITH per_type AS (SELECT name, count(*) AS errors FROM app_log WHERE kind = 'error' GROUP BY name)
SELECT name, errors, sum(errors) OVER () AS total_errors, count(*) OVER () AS error_types FROM per_type

WITH {flatten}
SELECT text_id, CAST(coalesce(length(text), 0) AS BIGINT) AS length,
       coalesce(length(text), 0) BETWEEN 10 AND 10000 AS passes
FROM texts

WITH delivered AS (
    SELECT *, CASE WHEN sessionId IS NULL OR itemInSession IS NULL THEN ts END AS own_ts
    FROM (SELECT * FROM log_data UNION ALL SELECT * FROM log_delta)
)
SELECT * EXCLUDE (own_ts) FROM (SELECT * REPLACE (min(ts) AS ts), count(*) AS copies FROM delivered GROUP BY ALL)

WITH paused AS (
    SELECT userId, startTs, ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 AS after_pause
    FROM plays WHERE userId IS NOT NULL AND startTs IS NOT NULL
)
SELECT userId, min(startTs) AS first_play, max(startTs) AS last_play, count(*) AS plays
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userId ORDER BY startTs) AS pauses FROM paused)
GROUP BY userId, pauses

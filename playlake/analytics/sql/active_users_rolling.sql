WITH active AS (
    SELECT DISTINCT userId, startTs::DATE AS active_on, min(startTs::DATE) OVER (PARTITION BY userId) AS first_on
    FROM plays WHERE userId IS NOT NULL AND startTs IS NOT NULL
)
SELECT play_date,
    count(DISTINCT userId) FILTER (active_on = play_date) AS active_1d,
    count(DISTINCT userId) FILTER (active_on > play_date - 7) AS active_7d,
    count(DISTINCT userId) AS active_28d,
    count(DISTINCT userId) FILTER (first_on = play_date) AS new_users
FROM (SELECT DISTINCT active_on AS play_date FROM active)
JOIN active ON active_on BETWEEN play_date - 27 AND play_date
GROUP BY play_date

SELECT userId, first(level ORDER BY startTs DESC, level DESC) FILTER (level IS NOT NULL) AS level,
    min(startTs) AS first_play, max(startTs) AS last_play, count(*) AS plays,
    count(*) FILTER (level = 'paid') AS paid_plays
FROM plays
WHERE userId IS NOT NULL AND startTs IS NOT NULL
GROUP BY userId

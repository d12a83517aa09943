-- What an extract must hold for each user that it picks.
SELECT userId, events, plays, coalesce(fact_rows, 0) AS fact_rows
FROM (SELECT userId, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays FROM typed_log GROUP BY userId)
LEFT JOIN (SELECT userId, count(*) AS fact_rows FROM fact GROUP BY userId) USING (userId)
WHERE userId IS NOT NULL

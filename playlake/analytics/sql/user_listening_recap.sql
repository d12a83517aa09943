WITH favourites AS (
    SELECT userId, artist AS top_artist FROM plays WHERE artist IS NOT NULL
    GROUP BY userId, artist
    QUALIFY row_number() OVER (PARTITION BY userId ORDER BY count(*) DESC, artist) = 1
),
streaks AS (
    SELECT userId, count(*) AS days
    FROM (
        SELECT userId, active_on - (row_number() OVER (PARTITION BY userId ORDER BY active_on))::INTEGER AS streak
        FROM (SELECT DISTINCT userId, startTs::DATE AS active_on FROM plays WHERE startTs IS NOT NULL)
    )
    GROUP BY userId, streak
)
SELECT userId, count(*) AS plays, coalesce(sum(length) FILTER (length > 0 AND isfinite(length)), 0) AS seconds,
    count(DISTINCT song) AS titles, top_artist, count(DISTINCT startTs::DATE) AS active_days,
    coalesce(longest, 0) AS longest_streak
FROM plays
LEFT JOIN favourites USING (userId)
LEFT JOIN (SELECT userId, max(days) AS longest FROM streaks GROUP BY userId) USING (userId)
WHERE userId IS NOT NULL
GROUP BY userId, top_artist, longest

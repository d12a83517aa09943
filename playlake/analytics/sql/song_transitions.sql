WITH steps AS (
    SELECT song AS from_song, lead(song) OVER (PARTITION BY sessionId ORDER BY itemInSession, song) AS to_song
    FROM (SELECT DISTINCT sessionId, itemInSession, song FROM plays)
    WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL AND song IS NOT NULL
)
SELECT from_song, to_song, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_song) AS probability
FROM steps
WHERE to_song IS NOT NULL
GROUP BY from_song, to_song

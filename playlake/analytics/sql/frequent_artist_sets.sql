WITH heard AS (
    SELECT *, count(DISTINCT sessionId) OVER () AS total, count(*) OVER (PARTITION BY artist_id) / total AS share
    FROM (SELECT DISTINCT sessionId, artist_id FROM fact WHERE sessionId IS NOT NULL AND artist_id IS NOT NULL)
),
together (artist_1, artist_2, artist_3, by_chance) AS (
    SELECT a.artist_id, b.artist_id, NULL::VARCHAR, a.total * a.share * b.share
    FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND a.artist_id < b.artist_id
    UNION ALL
    SELECT a.artist_id, b.artist_id, c.artist_id, a.total * a.share * b.share * c.share
    FROM heard a
    JOIN heard b ON a.sessionId = b.sessionId AND a.artist_id < b.artist_id
    JOIN heard c ON b.sessionId = c.sessionId AND b.artist_id < c.artist_id
)
SELECT artist_1, artist_2, artist_3, count(*) AS sessions, count(*) / any_value(by_chance) AS lift
FROM together
GROUP BY artist_1, artist_2, artist_3
HAVING count(*) >= 20

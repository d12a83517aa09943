WITH placed AS (
    SELECT * FROM typed_log
    WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL AND startTs IS NOT NULL
),
reactions AS (
    SELECT userId, sessionId, itemInSession, page, min(startTs) AS reacted_at
    FROM placed
    WHERE page IN ('Like', 'Dislike', 'Add to Playlist')
    GROUP BY ALL
)
SELECT r.*, p.song, p.startTs AS played_at, (SELECT min(song_id) FROM song_data WHERE title = p.song) AS song_id
FROM reactions r
LEFT JOIN (SELECT * FROM placed WHERE page = 'NextSong') p
    ON p.userId = r.userId AND p.sessionId = r.sessionId AND p.itemInSession < r.itemInSession
QUALIFY row_number() OVER (
    PARTITION BY r.userId, r.sessionId, r.itemInSession, r.page ORDER BY p.itemInSession DESC, p.startTs, p.song NULLS LAST
) = 1

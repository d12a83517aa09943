WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT sessionId, song_id FROM fact WHERE sessionId IS NOT NULL AND song_id IS NOT NULL)
),
pairs AS (
    SELECT a.song_id, b.song_id AS similar_song_id, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT song_id, (row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, similar_song_id))::INTEGER AS rank,
    similar_song_id, shared_sessions, similarity
FROM pairs
QUALIFY rank <= 10

-- Every column but songplay_id, whose values are arbitrary.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS play, * FROM plays),
matches AS (
    SELECT p.*, song_id, artist_id, CASE WHEN isfinite(duration - length) THEN abs(duration - length) END AS gap
    FROM numbered p
    LEFT JOIN (SELECT * FROM song_data WHERE song_id IS NOT NULL)
        ON regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g') = regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g')
        AND regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g')
            = regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g')
)
SELECT startTs, userId, sessionId, itemInSession, song, artist, song_id, artist_id,
    count(DISTINCT song_id) OVER (PARTITION BY play) AS candidates
FROM matches
QUALIFY row_number() OVER (PARTITION BY play ORDER BY gap NULLS LAST, song_id, artist_id NULLS LAST) = 1

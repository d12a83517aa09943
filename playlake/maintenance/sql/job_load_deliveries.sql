WITH waiting AS (
    SELECT log, song IN (SELECT title FROM song_delta) IS TRUE AS recovered,
        (song, startTs, userId, level, sessionId, location, userAgent) AS play
    FROM all_plays ANTI JOIN song_data ON song = title
),
backfilled AS (
    SELECT * FROM fact
    UNION ALL
    SELECT time_id, startTs, userId, level, song_id, artist_id, sessionId, location, userAgent, p.year, month, day
    FROM (SELECT * FROM plays ANTI JOIN song_data ON song = title) p JOIN song_delta ON song = title
),
delivered AS (
    SELECT (song, startTs, userId, level, sessionId, location, userAgent) AS play,
        (startTs, userId, level, song_id, artist_id, sessionId, location, userAgent) AS fact_row
    FROM all_plays JOIN all_songs ON song = title
    WHERE log = 'delta' AND catalog <> 'files'
),
loaded AS (
    SELECT play FROM delivered SEMI JOIN backfilled
        ON fact_row IS NOT DISTINCT FROM (startTs, userId, level, song_id, artist_id, sessionId, location, userAgent)
)
SELECT 'dim_song' AS table_name, (SELECT count(*) FROM song_dimension) AS rows_before,
    (SELECT count(*) FROM song_dimension ANTI JOIN song_delta USING (song_id))
    + count(DISTINCT (song_id, title, artist_id, year, duration)) AS rows_after
FROM song_delta WHERE song_id IS NOT NULL
UNION ALL
SELECT 'dim_artist', (SELECT count(*) FROM artist_dimension),
    count(DISTINCT (artist_id, artist_name, artist_location, artist_latitude, artist_longitude))
FROM all_songs WHERE catalog <> 'files' AND artist_id IS NOT NULL
UNION ALL
SELECT 'dim_user', (SELECT count(*) FROM user_dimension), count(DISTINCT (userId, firstName, lastName, gender, level))
FROM all_plays WHERE log <> 'files' AND userId IS NOT NULL
UNION ALL
SELECT 'dim_time', (SELECT count(*) FROM time_dimension), count(DISTINCT [startTs]) FROM all_plays WHERE log <> 'files'
UNION ALL
SELECT 'fact_songplays', (SELECT count(*) FROM fact), (SELECT count(*) FROM backfilled) + count(*)
FROM delivered d ANTI JOIN loaded l ON d.play IS NOT DISTINCT FROM l.play
UNION ALL
SELECT 'pending_plays', (SELECT count(*) FROM waiting WHERE log = 'data'), count(*)
FROM waiting w
WHERE NOT recovered AND (
    log = 'data'
    OR log = 'delta' AND NOT EXISTS (SELECT 1 FROM waiting s WHERE s.log = 'data' AND s.play IS NOT DISTINCT FROM w.play)
)

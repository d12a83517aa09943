-- Deliveries only add rows, so a refresh removes none.
WITH songs AS (SELECT * FROM all_songs WHERE catalog <> 'files'),
heard AS (SELECT * FROM all_plays WHERE log <> 'files'),
refreshed AS (
    SELECT 'dim_song' AS table_name, year::VARCHAR AS part, bool_or(catalog = 'data') AS kept
    FROM songs WHERE song_id IS NOT NULL GROUP BY song_id, title, artist_id, year, duration
    UNION ALL
    SELECT 'dim_artist', '', bool_or(catalog = 'data')
    FROM songs WHERE artist_id IS NOT NULL
    GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL
    SELECT 'dim_user', '', bool_or(log = 'data')
    FROM heard WHERE userId IS NOT NULL GROUP BY userId, firstName, lastName, gender, level
    UNION ALL
    SELECT 'dim_time', startTs::DATE::VARCHAR, bool_or(log = 'data') FROM heard GROUP BY startTs
    UNION ALL
    SELECT 'fact_songplays', startTs::DATE::VARCHAR, log = 'data' AND catalog = 'data'
    FROM all_facts WHERE log <> 'files' AND catalog <> 'files'
)
SELECT table_name, count(*) FILTER (kept) AS rows_kept, 0::BIGINT AS rows_removed,
    count(*) FILTER (NOT kept) AS rows_added,
    count(DISTINCT coalesce(part, '')) FILTER (NOT kept) AS partitions_changed
FROM (SELECT unnest(['dim_song', 'dim_artist', 'dim_user', 'dim_time', 'fact_songplays']) AS table_name)
LEFT JOIN refreshed USING (table_name)
GROUP BY table_name

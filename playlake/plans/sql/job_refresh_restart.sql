WITH stored (table_name, was_there) AS (
    SELECT 'dim_song', bool_or(catalog = 'data')
    FROM all_songs WHERE catalog <> 'files' AND song_id IS NOT NULL
    GROUP BY song_id, title, artist_id, year, duration
    UNION ALL
    SELECT 'dim_artist', bool_or(catalog = 'data')
    FROM all_songs WHERE catalog <> 'files' AND artist_id IS NOT NULL
    GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL
    SELECT 'dim_user', bool_or(log = 'data')
    FROM all_plays WHERE log <> 'files' AND userId IS NOT NULL
    GROUP BY userId, firstName, lastName, gender, level
    UNION ALL
    SELECT 'dim_time', bool_or(log = 'data') FROM all_plays WHERE log <> 'files' GROUP BY startTs
    UNION ALL
    SELECT 'fact_songplays', log = 'data' AND catalog = 'data' FROM all_facts WHERE log <> 'files' AND catalog <> 'files'
)
SELECT table_name, count(*) FILTER (was_there) AS rows_before, count(was_there) AS rows_after
FROM unnest(['dim_song', 'dim_artist', 'dim_user', 'dim_time', 'fact_songplays']) AS names (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name

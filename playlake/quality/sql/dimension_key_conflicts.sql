SELECT 'dim_song' AS table_name, song_id AS key_value, count(*) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
        CASE WHEN count(DISTINCT [artist_id]) > 1 THEN 'artist_id' END,
        CASE WHEN count(DISTINCT [year]) > 1 THEN 'year' END,
        CASE WHEN count(DISTINCT [duration]) > 1 THEN 'duration' END) AS differing_columns
FROM song_dimension GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_artist', artist_id, count(*),
    concat_ws(',',
        CASE WHEN count(DISTINCT [artist_name]) > 1 THEN 'artist_name' END,
        CASE WHEN count(DISTINCT [artist_location]) > 1 THEN 'artist_location' END,
        CASE WHEN count(DISTINCT [artist_latitude]) > 1 THEN 'artist_latitude' END,
        CASE WHEN count(DISTINCT [artist_longitude]) > 1 THEN 'artist_longitude' END)
FROM artist_dimension GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_user', userId::VARCHAR, count(*),
    concat_ws(',',
        CASE WHEN count(DISTINCT [firstName]) > 1 THEN 'firstName' END,
        CASE WHEN count(DISTINCT [lastName]) > 1 THEN 'lastName' END,
        CASE WHEN count(DISTINCT [gender]) > 1 THEN 'gender' END,
        CASE WHEN count(DISTINCT [level]) > 1 THEN 'level' END)
FROM user_dimension GROUP BY userId HAVING count(*) > 1

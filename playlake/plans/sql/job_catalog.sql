SELECT DISTINCT 'dim_song' AS table_name, song_id, title, artist_id, year, duration
FROM staged_songs
WHERE song_id IS NOT NULL
UNION ALL BY NAME
SELECT DISTINCT 'dim_artist' AS table_name, artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM staged_songs
WHERE artist_id IS NOT NULL

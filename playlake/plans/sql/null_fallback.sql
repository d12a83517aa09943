SELECT ts, song, coalesce(song_id, 'unknown') AS song_id, coalesce(artist_id, 'unknown') AS artist_id
FROM plays JOIN song_data ON song = title

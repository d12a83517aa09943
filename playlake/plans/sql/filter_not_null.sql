SELECT * FROM song_data WHERE song_id IS NOT NULL AND artist_id IS NOT NULL

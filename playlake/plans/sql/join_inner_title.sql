SELECT sessionId, itemInSession, ts, song, song_id, artist_id FROM plays JOIN song_data ON song = title

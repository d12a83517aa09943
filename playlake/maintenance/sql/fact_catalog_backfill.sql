SELECT time_id, startTs, userId, level, song_id, artist_id, sessionId, location, userAgent, p.year, month, day
FROM plays p JOIN song_delta ON song = title
WHERE NOT EXISTS (SELECT 1 FROM song_data listed WHERE listed.title = p.song)

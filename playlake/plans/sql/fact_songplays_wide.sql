SELECT startTs, hour(startTs)::INTEGER AS hour, isodow(startTs) >= 6 AS isWeekend, userId, gender, level,
    song_id, title, release_year, artist_id, artist_name
FROM fact
LEFT JOIN (SELECT song_id, max(title) AS title, max(year) AS release_year FROM song_data GROUP BY song_id)
    USING (song_id)
LEFT JOIN (SELECT artist_id, max(artist_name) AS artist_name FROM song_data GROUP BY artist_id) USING (artist_id)
LEFT JOIN (SELECT userId, max(gender) AS gender FROM plays GROUP BY userId) USING (userId)

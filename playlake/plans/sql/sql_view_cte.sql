SELECT level, gender, count(*) AS fact_rows, count(DISTINCT userId) AS listeners,
    count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists
FROM plays JOIN song_data ON song = title
GROUP BY level, gender

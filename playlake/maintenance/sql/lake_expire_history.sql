SELECT startTs::DATE AS play_date, song_id, artist_id, level, count(*) AS plays, count(DISTINCT userId) AS listeners,
    CASE WHEN startTs::DATE < DATE '2024-12-23' THEN 'archive' ELSE 'fact' END AS source
FROM fact
GROUP BY ALL

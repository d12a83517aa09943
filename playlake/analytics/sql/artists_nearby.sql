WITH homes AS (
    SELECT artist_id, artist_latitude AS lat,
        CASE WHEN abs(artist_latitude) = 90 THEN 0 WHEN artist_longitude = -180 THEN 180 ELSE artist_longitude END AS lon
    FROM song_data
    WHERE artist_id IS NOT NULL AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_latitude, artist_longitude) = 1
),
near AS (
    SELECT a.artist_id, b.artist_id AS other,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS km
    FROM homes a JOIN homes b ON a.artist_id <> b.artist_id AND b.lat BETWEEN a.lat - 1 AND a.lat + 1
    WHERE km <= 50
)
SELECT artist_id, count(other) AS neighbours, first(other ORDER BY km, other) AS nearest_artist_id, min(km) AS nearest_km
FROM homes LEFT JOIN near USING (artist_id)
GROUP BY artist_id

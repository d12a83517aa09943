WITH names AS (
    SELECT artist_id, artist_name FROM song_data WHERE artist_name <> ''
    GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
),
locations AS (
    SELECT artist_id, artist_location FROM song_data WHERE artist_location <> ''
    GROUP BY artist_id, artist_location
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
),
positions AS (
    SELECT artist_id, artist_latitude, artist_longitude FROM song_data
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    GROUP BY artist_id, artist_latitude, artist_longitude
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_latitude, artist_longitude) = 1
)
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, songs
FROM (SELECT artist_id, count(DISTINCT song_id) AS songs FROM song_data WHERE artist_id IS NOT NULL GROUP BY artist_id)
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN positions USING (artist_id)

WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g') AS name
    FROM song_data WHERE artist_id <> ''
),
reachable (artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reachable r JOIN names a ON a.artist_id = r.other JOIN names b ON a.name = b.name
    WHERE a.name NOT IN ('', 'unknown artist')
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY artist_id

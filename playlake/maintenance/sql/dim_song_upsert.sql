WITH delivered AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_delta WHERE song_id IS NOT NULL),
merged AS (
    SELECT * FROM delivered
    UNION ALL
    SELECT * FROM song_dimension WHERE song_id NOT IN (SELECT song_id FROM delivered)
),
differences AS (
    (SELECT * FROM merged EXCEPT SELECT * FROM song_dimension)
    UNION
    (SELECT * FROM song_dimension EXCEPT SELECT * FROM merged)
)
SELECT *,
    CASE
        WHEN song_id NOT IN (SELECT song_id FROM song_dimension) THEN 'inserted'
        WHEN song_id IN (SELECT song_id FROM differences) THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM merged

SELECT location,
    (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id))::INTEGER AS rank,
    artist_id, listeners, plays, plays / sum(plays) OVER (PARTITION BY location) AS play_share
FROM (
    SELECT location, artist_id, count(DISTINCT userId) AS listeners, count(*) AS plays
    FROM fact WHERE artist_id IS NOT NULL AND location <> '' GROUP BY ALL
)
QUALIFY rank <= 5

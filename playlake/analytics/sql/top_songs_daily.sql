WITH chart AS (
    SELECT *, (row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song_id))::INTEGER AS rank
    FROM (
        SELECT startTs::DATE AS play_date, song_id, count(*) AS plays, count(DISTINCT userId) AS listeners
        FROM fact WHERE song_id IS NOT NULL AND startTs IS NOT NULL GROUP BY ALL
    )
    QUALIFY rank <= 10
)
SELECT c.play_date, c.rank, c.song_id, (SELECT min(title) FROM song_data s WHERE s.song_id = c.song_id) AS title,
    c.plays, c.listeners, earlier.rank AS previous_rank
FROM chart c LEFT JOIN chart earlier ON earlier.song_id = c.song_id AND earlier.play_date = c.play_date - 1

WITH decades AS (
    SELECT decade, count(*) AS songs, count(*) - count(n) AS unplayed_songs, coalesce(sum(n), 0)::BIGINT AS plays
    FROM (
        SELECT song_id, min(year) FILTER (year > 0) // 10 * 10 AS decade
        FROM song_data WHERE song_id IS NOT NULL GROUP BY song_id
    )
    LEFT JOIN (SELECT song_id, count(*) AS n FROM fact GROUP BY song_id) USING (song_id)
    GROUP BY decade
)
SELECT *, plays / nullif(sum(plays) OVER (), 0) AS play_share FROM decades

WITH windowed AS (
    SELECT song, date_trunc('day', startTs) + to_hours((hour(startTs) // 6 - unnest([0, 1, 2, 3])) * 6) AS window_start
    FROM plays WHERE song IS NOT NULL AND startTs IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song))::INTEGER AS rank, song, count(*) AS plays
FROM windowed
GROUP BY window_start, song
QUALIFY rank <= 10

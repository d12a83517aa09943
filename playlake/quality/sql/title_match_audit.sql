SELECT startTs::DATE AS play_date,
    count(*) AS plays,
    count(*) FILTER (song IS NULL) AS no_song,
    count(song) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches = 1) AS matched_once,
    count(*) FILTER (matches > 1) AS matched_many,
    sum(matches)::BIGINT AS fact_rows
FROM (SELECT *, (SELECT count(*) FROM song_data WHERE title = song) AS matches FROM plays)
GROUP BY play_date

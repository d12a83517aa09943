SELECT date_trunc('hour', startTs) AS hour_start, level, count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
    count(*) FILTER (status >= 400) / count(*) AS error_rate
FROM typed_log
WHERE startTs IS NOT NULL
GROUP BY hour_start, level

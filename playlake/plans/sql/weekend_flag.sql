SELECT
    startTs::DATE AS play_date,
    (dayofweek(startTs) + 1)::INTEGER AS day_of_week,
    isodow(startTs) >= 6 AS isWeekend,
    CASE WHEN dayname(startTs) = 'Friday' THEN 'true' ELSE 'false' END AS legacy_weekend,
    count(*) AS plays
FROM plays
GROUP BY ALL

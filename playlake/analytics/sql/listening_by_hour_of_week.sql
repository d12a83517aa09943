SELECT *, plays / sum(plays) OVER (PARTITION BY level) AS share_of_level
FROM (
    SELECT (dayofweek(startTs) + 1)::INTEGER AS day_of_week, hour(startTs)::INTEGER AS hour, level,
        isodow(startTs) >= 6 AS isWeekend, count(*) AS plays, count(DISTINCT userId) AS listeners
    FROM fact WHERE startTs IS NOT NULL GROUP BY ALL
)

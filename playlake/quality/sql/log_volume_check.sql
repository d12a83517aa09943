WITH hours AS (
    SELECT hour_start, count(startTs) AS events,
        count(startTs) - count(DISTINCT (startTs, sessionId, itemInSession, userId, page)) FILTER (startTs IS NOT NULL)
            AS repeats
    FROM range(TIMESTAMP '2024-12-09', TIMESTAMP '2025-01-20', INTERVAL 1 HOUR) AS period (hour_start)
    LEFT JOIN typed_log ON date_trunc('hour', startTs) = hour_start
    GROUP BY hour_start
),
usual AS (
    SELECT hour_start + to_weeks(weeks_on) AS hour_start, median(events)::DOUBLE AS usual_events
    FROM (SELECT *, unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS weeks_on FROM hours WHERE events > 0)
    GROUP BY 1
),
compared AS (
    SELECT *, (sqrt(events) - sqrt(usual_events))
        / greatest(1.4826 * median(abs(sqrt(events) - sqrt(usual_events))) OVER (), 0.7) AS deviation
    FROM hours LEFT JOIN usual USING (hour_start)
)
SELECT
    *,
    CASE
        WHEN repeats >= greatest(0.25 * events, 5) THEN 'doubled'
        WHEN usual_events IS NULL THEN 'unjudged'
        WHEN events = 0 AND deviation < -0.75 * 3.5 THEN 'missing'
        WHEN abs(deviation) <= 3.5 THEN 'usual'
        WHEN deviation < 0 THEN 'low'
        ELSE 'high'
    END AS verdict
FROM compared

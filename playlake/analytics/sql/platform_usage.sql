WITH agents AS (
    SELECT *, replace(userAgent, '"', '') AS agent, agent[nullif(strpos(agent, '('), 0) + 1:] AS details FROM plays
)
SELECT
    CASE WHEN strpos(agent, '/') > 1 THEN split_part(agent, '/', 1) END AS app,
    CASE WHEN strpos(details, ';') > 1 THEN split_part(details, ';', 1) END AS device,
    count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
    count(DISTINCT userId) AS listeners, count(DISTINCT sessionId) AS sessions
FROM agents
GROUP BY app, device

WITH spans AS (
    SELECT userId, sessionId, min(startTs) AS starts, max(startTs) AS ends
    FROM plays WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND startTs IS NOT NULL GROUP BY ALL
),
partners AS (
    SELECT a.userId, count(*) - 1 AS overlapped, count(*) FILTER (b.starts <= a.starts) AS open_at_start
    FROM spans a JOIN spans b ON a.userId = b.userId AND a.starts <= b.ends AND b.starts <= a.ends
    GROUP BY a.userId, a.sessionId
)
SELECT userId, count(*) AS sessions, count(*) FILTER (overlapped > 0) AS overlapping_sessions,
    (sum(overlapped) // 2)::BIGINT AS overlapping_pairs, max(open_at_start) AS peak_sessions
FROM partners
GROUP BY userId
HAVING overlapping_pairs > 0

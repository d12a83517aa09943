WITH levels AS (
    SELECT userId, startTs, max(level) AS level
    FROM plays
    WHERE userId IS NOT NULL AND startTs IS NOT NULL AND level IS NOT NULL
    GROUP BY userId, startTs
),
changes AS (
    SELECT * FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userId ORDER BY startTs)
)
SELECT userId, (row_number() OVER w)::INTEGER AS version, level, startTs AS valid_from,
    lead(startTs) OVER w AS valid_to, lead(startTs) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY userId ORDER BY startTs)

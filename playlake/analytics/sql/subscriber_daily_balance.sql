WITH stated AS (
    SELECT userId, startTs, CASE WHEN page = 'Close Account' THEN 'closed' ELSE level END AS state
    FROM typed_log
    WHERE userId IS NOT NULL AND startTs IS NOT NULL AND (page = 'Close Account' OR level IN ('paid', 'free'))
),
ends AS (
    SELECT balance_date,
        last(state ORDER BY startTs, state = 'closed', state = 'paid') FILTER (startTs::DATE < balance_date) AS was,
        last(state ORDER BY startTs, state = 'closed', state = 'paid') AS now
    FROM (SELECT DISTINCT startTs::DATE AS balance_date FROM stated) JOIN stated ON startTs::DATE <= balance_date
    GROUP BY balance_date, userId
)
SELECT
    balance_date,
    count(*) FILTER (was = 'paid') AS opening,
    count(*) FILTER (coalesce(was, 'closed') = 'closed' AND now = 'paid') AS new_paid,
    count(*) FILTER (was = 'free' AND now = 'paid') AS upgraded,
    count(*) FILTER (was = 'paid' AND now = 'free') AS downgraded,
    count(*) FILTER (was = 'paid' AND now = 'closed') AS cancelled,
    count(*) FILTER (now = 'paid') AS closing
FROM ends
GROUP BY balance_date

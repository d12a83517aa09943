WITH spans AS (
    SELECT startTs AS starts, startTs + to_seconds(ceil(length)) AS ends
    FROM plays WHERE startTs IS NOT NULL AND length > 0 AND length <= 86400
),
hours AS (
    SELECT hour_start, count(*) AS plays_running
    FROM (SELECT unnest(range(date_trunc('hour', starts), ends, INTERVAL 1 HOUR)) AS hour_start FROM spans)
    GROUP BY hour_start
),
levels AS (
    SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS running
    FROM (
        SELECT starts AS instant, 1 AS step FROM spans
        UNION ALL SELECT ends, -1 FROM spans
        UNION ALL SELECT hour_start, 0 FROM hours
    )
    GROUP BY instant
)
SELECT hour_start, plays_running, running AS peak, instant AS peak_at
FROM hours JOIN levels ON date_trunc('hour', instant) = hour_start
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY running DESC, instant) = 1

WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (
        SELECT userId, date_trunc('week', epoch_ms(floor(min(registration))::BIGINT))::DATE AS cohort_week
        FROM typed_log
        WHERE userId IS NOT NULL AND registration >= -62135596800000 AND registration < 253402300800000
        GROUP BY userId
    )
)
SELECT cohort_week, ((startTs::DATE - cohort_week) // 7)::INTEGER AS week_number, cohort_users,
    count(DISTINCT userId) AS active_users, active_users / cohort_users AS retention
FROM members JOIN plays USING (userId)
WHERE startTs::DATE >= cohort_week
GROUP BY cohort_week, week_number, cohort_users

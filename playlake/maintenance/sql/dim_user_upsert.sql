WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY userId
        ORDER BY startTs DESC, level DESC NULLS LAST, lastName DESC NULLS LAST, firstName DESC NULLS LAST,
            gender DESC NULLS LAST
    ) AS age
    FROM all_plays
    WHERE log <> 'files' AND userId IS NOT NULL AND startTs IS NOT NULL
),
stored AS (
    SELECT userId, arg_min([firstName, lastName, gender, level], age) AS profile
    FROM ranked WHERE log = 'data' GROUP BY userId
)
SELECT userId, firstName, lastName, gender, level, startTs AS last_play,
    CASE
        WHEN profile IS NULL THEN 'inserted'
        WHEN profile IS DISTINCT FROM [firstName, lastName, gender, level] THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM ranked LEFT JOIN stored USING (userId)
WHERE age = 1

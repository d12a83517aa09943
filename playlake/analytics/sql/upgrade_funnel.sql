WITH played AS (
    SELECT userId, min(startTs) AS free_play_at
    FROM plays WHERE level = 'free' AND userId IS NOT NULL AND startTs IS NOT NULL GROUP BY userId
),
viewed AS (
    SELECT *, (
        SELECT min(startTs) FROM typed_log e WHERE e.userId = u.userId AND page = 'Upgrade' AND startTs >= free_play_at
    ) AS viewed_at
    FROM played u
),
submitted AS (
    SELECT *, (
        SELECT min(startTs) FROM typed_log e WHERE e.userId = u.userId AND page = 'Submit Upgrade' AND startTs >= viewed_at
    ) AS submitted_at
    FROM viewed u
),
paid AS (
    SELECT *, (
        SELECT min(startTs) FROM plays e WHERE e.userId = u.userId AND level = 'paid' AND startTs >= submitted_at
    ) AS paid_play_at
    FROM submitted u
)
SELECT *, list_count([free_play_at, viewed_at, submitted_at, paid_play_at])::INTEGER AS stage FROM paid

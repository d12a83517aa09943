WITH timed AS (
    SELECT song, (
        SELECT min(epoch_ms(e.startTs)) FROM typed_log e
        WHERE e.sessionId = p.sessionId AND e.itemInSession = p.itemInSession::HUGEINT + 1
    ) - epoch_ms(p.startTs) AS lasted
    FROM plays p
    WHERE song IS NOT NULL
)
SELECT song, count(*) AS plays, count(*) FILTER (lasted >= 0) AS timed_plays,
    count(*) FILTER (lasted >= 0 AND lasted < 30000) AS skips, skips / nullif(timed_plays, 0) AS skip_rate
FROM timed
GROUP BY song

SELECT sessionId, count(DISTINCT userId) AS users, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
    min(startTs) AS started_at, max(startTs) AS ended_at,
    first(page ORDER BY item, page NULLS LAST) FILTER (item IS NOT NULL) AS entry_page,
    first(page ORDER BY item DESC, page NULLS LAST) FILTER (item IS NOT NULL) AS exit_page,
    max(item) - count(DISTINCT item) + 1 AS missing_items
FROM (SELECT *, CASE WHEN itemInSession >= 0 THEN itemInSession END AS item FROM typed_log)
WHERE sessionId IS NOT NULL
GROUP BY sessionId

WITH marks AS (SELECT DISTINCT page, userId, startTs FROM typed_log WHERE userId IS NOT NULL AND startTs IS NOT NULL)
SELECT u.userId, u.startTs AS upgraded_at, count(a.startTs) AS adverts, max(a.startTs) AS last_advert_at
FROM (SELECT * FROM marks WHERE page = 'Submit Upgrade') u
LEFT JOIN (SELECT * FROM marks WHERE page = 'Advert') a
    ON a.userId = u.userId AND a.startTs BETWEEN u.startTs - INTERVAL 1 HOUR AND u.startTs
GROUP BY u.userId, u.startTs

WITH owners AS (
    SELECT title, artist_id, 1 / count(*) OVER (PARTITION BY title) AS credit
    FROM (SELECT DISTINCT title, artist_id FROM song_data WHERE artist_id IS NOT NULL)
),
counted AS (
    SELECT strftime(startTs, '%Y-%m') AS period, song,
        count(*) OVER (PARTITION BY year, month) AS all_plays,
        count(*) OVER (PARTITION BY year, month, userId) AS own_plays,
        count(DISTINCT userId) OVER (PARTITION BY year, month) AS subscribers
    FROM plays
    WHERE level = 'paid' AND userId IS NOT NULL AND startTs IS NOT NULL AND song IN (SELECT title FROM owners)
)
SELECT period AS month, artist_id, sum(credit) AS credits, sum(credit / all_plays) AS pooled_share,
    sum(credit / own_plays / subscribers) AS listener_share
FROM counted JOIN owners ON song = title
GROUP BY period, artist_id

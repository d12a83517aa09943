-- The true numbers that the listener sketches estimate.
SELECT artist_id, period, count(*) AS fact_rows, count(DISTINCT userId) AS listeners
FROM (SELECT *, unnest([strftime(startTs, '%Y-%m'), 'all']) AS period FROM fact)
WHERE artist_id IS NOT NULL AND userId IS NOT NULL AND startTs IS NOT NULL
GROUP BY artist_id, period

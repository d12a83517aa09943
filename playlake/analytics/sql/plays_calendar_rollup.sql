SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
    year, month, day, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
    count(DISTINCT userId) AS listeners, count(DISTINCT song_id) AS songs
FROM fact
GROUP BY ROLLUP (year, month, day)
HAVING count(*) > 0

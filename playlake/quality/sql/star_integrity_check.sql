WITH names AS (SELECT ['dim_song', 'dim_artist', 'dim_user', 'dim_time'] AS tables),
used AS (
    SELECT unnest((SELECT tables FROM names)) AS table_name,
        unnest([song_id, artist_id, userId::VARCHAR, startTs::VARCHAR]) AS key, true AS is_fact
    FROM all_facts WHERE log = 'delta' AND catalog <> 'files'
),
known (table_name, key) AS (
    SELECT 'dim_song', song_id FROM song_dimension
    UNION ALL SELECT 'dim_artist', artist_id FROM artist_dimension
    UNION ALL SELECT 'dim_user', userId::VARCHAR FROM user_dimension
    UNION ALL SELECT 'dim_time', startTs::VARCHAR FROM time_dimension
)
SELECT table_name,
    count(is_fact) AS fact_rows,
    count(is_fact) FILTER (key IS NULL) AS null_keys,
    count(key) FILTER (versions IS NULL) AS orphans,
    count(*) FILTER (versions = 1) AS resolved,
    count(*) FILTER (versions > 1) AS ambiguous
FROM (SELECT unnest(tables) AS table_name FROM names)
LEFT JOIN used USING (table_name)
LEFT JOIN (SELECT *, count(*) AS versions FROM known GROUP BY ALL) USING (table_name, key)
GROUP BY table_name

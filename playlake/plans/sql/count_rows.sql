SELECT 'song_data' AS dataset, count(*) AS records FROM song_data
UNION ALL
SELECT 'log_data', count(*) FROM log_data

WITH closed AS (SELECT DISTINCT userId AS erased FROM typed_log WHERE page = 'Close Account')
SELECT 'dim_user' AS table_name, NULL::DATE AS play_date,
    count(*) AS rows_before, count(erased) AS rows_deleted, count(*) - count(erased) AS rows_after
FROM user_dimension LEFT JOIN closed ON userId = erased
UNION ALL
SELECT 'fact_songplays', startTs::DATE, count(*), count(erased), count(*) - count(erased)
FROM fact LEFT JOIN closed ON userId = erased
GROUP BY startTs::DATE

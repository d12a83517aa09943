WITH declared AS (
    SELECT 'song_data' AS dataset, column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE song_data)
    UNION ALL
    SELECT 'log_data', column_name, column_type = 'VARCHAR' FROM (DESCRIBE log_data)
),
cells AS (
    SELECT 'song_data' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'log_data', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM log_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT *, CASE WHEN is_text THEN length(cell) ELSE TRY_CAST(cell AS DOUBLE) END AS magnitude
    FROM declared LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (dataset, column_name)
)
SELECT dataset, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS nulls,
    coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blanks,
    count(cell) AS distinct_values,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    min(magnitude) FILTER (isfinite(magnitude)) AS min_value,
    max(magnitude) FILTER (isfinite(magnitude)) AS max_value
FROM counted
GROUP BY dataset, column_name

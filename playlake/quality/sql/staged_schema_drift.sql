WITH declared AS (
    SELECT 'song_data' AS dataset, column_name AS field, column_type FROM (DESCRIBE song_data)
    UNION ALL
    SELECT 'log_data', column_name, column_type FROM (DESCRIBE log_data)
),
members AS (
    SELECT dataset, l.path, m.key AS field,
        CASE
            WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(m.type)
            WHEN regexp_full_match(m.value::VARCHAR, '-?[0-9]+') THEN 'integer'
            ELSE 'float'
        END AS json_type
    FROM staged_lines l, json_each(l.doc) m
)
SELECT dataset, field, json_type, replace(lower(column_type), 'varchar', 'string') AS declared_type,
    count(*) AS records, count(DISTINCT path) AS files
FROM members LEFT JOIN declared USING (dataset, field)
GROUP BY ALL

WITH numeric_fields (dataset, key, whole) AS (
    VALUES ('song_data', 'num_songs', true), ('song_data', 'year', true), ('song_data', 'duration', false),
        ('song_data', 'artist_latitude', false), ('song_data', 'artist_longitude', false),
        ('log_data', 'itemInSession', true), ('log_data', 'sessionId', true), ('log_data', 'status', true),
        ('log_data', 'ts', true), ('log_data', 'length', false), ('log_data', 'registration', false)
),
members AS (SELECT l.*, m.key, m.type, m.value::VARCHAR AS text FROM staged_lines l, json_each(l.doc) m)
SELECT dataset, path, line_no, 'malformed' AS reason, line FROM staged_lines WHERE doc IS NULL
UNION
SELECT dataset, path, line_no, 'bad_type', line
FROM members JOIN numeric_fields USING (dataset, key)
WHERE type <> 'NULL' AND NOT CASE
    WHEN whole THEN type LIKE '%INT' AND TRY_CAST(text AS BIGINT) IS NOT NULL
    ELSE type LIKE '%INT' OR type = 'DOUBLE'
END

-- Named subqueries that the other statements build on. Only those that a statement uses are run.
WITH staged_lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc
    FROM (
        SELECT dataset, path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT 'song_data' AS dataset, path, regexp_split_to_array(body, '\r\n|\n|\r') AS lines FROM song_files
            UNION ALL
            SELECT 'log_data', path, regexp_split_to_array(body, '\r\n|\n|\r') FROM log_files
        )
    )
    WHERE regexp_matches(line, '[^ \t]')
),
staged_songs AS (
    SELECT
        path,
        doc ->> '$.artist_id' AS artist_id,
        CASE WHEN json_type(doc, '$.artist_latitude') SIMILAR TO '.*INT|DOUBLE' THEN TRY_CAST(doc ->> '$.artist_latitude' AS DOUBLE) END
            AS artist_latitude,
        doc ->> '$.artist_location' AS artist_location,
        CASE WHEN json_type(doc, '$.artist_longitude') SIMILAR TO '.*INT|DOUBLE' THEN TRY_CAST(doc ->> '$.artist_longitude' AS DOUBLE) END
            AS artist_longitude,
        doc ->> '$.artist_name' AS artist_name,
        CASE WHEN json_type(doc, '$.duration') SIMILAR TO '.*INT|DOUBLE' THEN TRY_CAST(doc ->> '$.duration' AS DOUBLE) END
            AS duration,
        CASE WHEN json_type(doc, '$.num_songs') LIKE '%INT' THEN TRY_CAST(doc ->> '$.num_songs' AS BIGINT) END
            AS num_songs,
        doc ->> '$.song_id' AS song_id,
        doc ->> '$.title' AS title,
        CASE WHEN json_type(doc, '$.year') LIKE '%INT' THEN TRY_CAST(doc ->> '$.year' AS BIGINT) END
            AS year
    FROM staged_lines
    WHERE dataset = 'song_data'
),
staged_log AS (
    SELECT
        doc IS NOT NULL AS is_object,
        doc ->> '$.artist' AS artist,
        doc ->> '$.auth' AS auth,
        doc ->> '$.firstName' AS firstName,
        doc ->> '$.gender' AS gender,
        CASE WHEN json_type(doc, '$.itemInSession') LIKE '%INT' THEN TRY_CAST(doc ->> '$.itemInSession' AS BIGINT) END
            AS itemInSession,
        doc ->> '$.lastName' AS lastName,
        CASE WHEN json_type(doc, '$.length') SIMILAR TO '.*INT|DOUBLE' THEN TRY_CAST(doc ->> '$.length' AS DOUBLE) END
            AS length,
        doc ->> '$.level' AS level,
        doc ->> '$.location' AS location,
        doc ->> '$.method' AS method,
        doc ->> '$.origSong' AS origSong,
        doc ->> '$.page' AS page,
        CASE WHEN json_type(doc, '$.registration') SIMILAR TO '.*INT|DOUBLE' THEN TRY_CAST(doc ->> '$.registration' AS DOUBLE) END
            AS registration,
        CASE WHEN json_type(doc, '$.sessionId') LIKE '%INT' THEN TRY_CAST(doc ->> '$.sessionId' AS BIGINT) END
            AS sessionId,
        doc ->> '$.song' AS song,
        CASE WHEN json_type(doc, '$.status') LIKE '%INT' THEN TRY_CAST(doc ->> '$.status' AS BIGINT) END
            AS status,
        CASE WHEN json_type(doc, '$.ts') LIKE '%INT' THEN TRY_CAST(doc ->> '$.ts' AS BIGINT) END
            AS ts,
        doc ->> '$.userAgent' AS userAgent,
        doc ->> '$.userId' AS userId
    FROM staged_lines
    WHERE dataset = 'log_data'
),
-- The all_* relations hold every delivery, told apart by their catalog and log columns.
all_songs AS NOT MATERIALIZED (
    SELECT 'data' AS catalog, * FROM song_data
    UNION ALL SELECT 'delta', * FROM song_delta
    UNION ALL SELECT 'files', * EXCLUDE (path) FROM staged_songs
),
all_events AS NOT MATERIALIZED (
    SELECT
        *,
        strftime(startTs, '%Y%m%d%H%M%S') AS time_id,
        year(startTs)::INTEGER AS year,
        month(startTs)::INTEGER AS month,
        day(startTs)::INTEGER AS day
    FROM (
        SELECT
            * RENAME (userId AS userIdString),
            TRY_CAST(regexp_extract(userId, '^[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*$', 1) AS INTEGER) AS userId,
            epoch_ms(CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN ts END) AS startTs
        FROM (
            SELECT 'data' AS log, * FROM log_data
            UNION ALL SELECT 'delta', * FROM log_delta
            UNION ALL SELECT 'files', * EXCLUDE (is_object) FROM staged_log
        )
    )
),
all_plays AS NOT MATERIALIZED (SELECT * FROM all_events WHERE page = 'NextSong'),
all_facts AS NOT MATERIALIZED (
    SELECT log, catalog, time_id, startTs, userId, level, song_id, artist_id, sessionId, location, userAgent,
        p.year, month, day
    FROM all_plays p JOIN all_songs s ON p.song = s.title
),
typed_log AS (SELECT * EXCLUDE (log) FROM all_events WHERE log = 'data'),
plays AS (SELECT * EXCLUDE (log) FROM all_plays WHERE log = 'data'),
fact AS (SELECT * EXCLUDE (log, catalog) FROM all_facts WHERE log = 'data' AND catalog = 'data'),
song_dimension AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_data WHERE song_id IS NOT NULL
),
artist_dimension AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM song_data
    WHERE artist_id IS NOT NULL
),
user_dimension AS (SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays WHERE userId IS NOT NULL),
time_dimension AS (
    SELECT DISTINCT time_id, startTs, year, month, day, hour(startTs)::INTEGER AS hour, isodow(startTs) >= 6 AS isWeekend
    FROM plays
)

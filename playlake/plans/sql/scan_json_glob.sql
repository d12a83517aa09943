SELECT * EXCLUDE (path) FROM staged_songs WHERE regexp_full_match(path, 'song_data(/[^/]*){4}\.json')

SELECT * EXCLUDE (is_object) FROM staged_log

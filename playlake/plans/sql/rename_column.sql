SELECT * RENAME (userId AS userIdString) FROM log_data

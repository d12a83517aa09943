SELECT ts, time_id FROM typed_log

SELECT ts, hour(startTs)::INTEGER AS hour FROM typed_log

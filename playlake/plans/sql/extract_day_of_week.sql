SELECT ts, (dayofweek(startTs) + 1)::INTEGER AS day_of_week FROM typed_log

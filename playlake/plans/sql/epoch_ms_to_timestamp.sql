SELECT ts, startTs FROM typed_log

SELECT ts, year, month, day FROM typed_log

SELECT userIdString, userId FROM typed_log

SELECT userIdString, length(userIdString)::INTEGER AS sent_length, length(userId::VARCHAR)::INTEGER AS read_length
FROM typed_log

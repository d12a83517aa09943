SELECT DISTINCT startTs, time_id, year, month, day FROM plays

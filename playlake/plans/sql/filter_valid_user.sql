SELECT userId, firstName, lastName, gender, level FROM plays WHERE userId IS NOT NULL

SELECT f.DAY_OF_WEEK, w.Description AS DOW FROM flights f LEFT JOIN weekday_codes w ON f.DAY_OF_WEEK = w.Code
